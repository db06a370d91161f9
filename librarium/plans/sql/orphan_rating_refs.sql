-- uses: bronze_ratings, known_works, known_editions
SELECT work_key, edition_key, reason, count(*) AS ratings
FROM (
  SELECT work_key, edition_key,
         CASE WHEN work_key NOT IN (SELECT w FROM known_works) THEN 'work_unknown'
              WHEN edition_key IS NOT NULL AND edition_key <> '' AND edition_key NOT IN (SELECT k FROM known_editions)
                THEN 'edition_unknown' END AS reason
  FROM bronze_ratings
  WHERE work_key IS NOT NULL
)
WHERE reason IS NOT NULL
GROUP BY work_key, edition_key, reason
