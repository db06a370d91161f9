-- uses: current_edition_keys
SELECT subject, count(DISTINCT key) AS editions
FROM (SELECT key, unnest(subjects) AS subject FROM current_edition_keys)
WHERE subject IS NOT NULL
GROUP BY subject
