-- uses: author_current, current_edition_keys, valid_ratings
SELECT a.key AS author_key, a.name,
       count(aw.work_key) AS works,
       count(w.n) AS rated_works,
       coalesce(sum(w.n), 0)::BIGINT AS ratings,
       sum(w.s) / sum(w.n) AS avg_rating
FROM author_current a
LEFT JOIN (
  SELECT DISTINCT author_key, work_key
  FROM (SELECT unnest(author_keys) AS author_key, work_keys FROM current_edition_keys),
       LATERAL (SELECT unnest(work_keys) AS work_key)
) aw ON aw.author_key = a.key
LEFT JOIN (
  SELECT work_key, count(*) AS n, sum(stars) AS s FROM valid_ratings WHERE work_key IS NOT NULL GROUP BY work_key
) w ON w.work_key = aw.work_key
GROUP BY a.key, a.name
