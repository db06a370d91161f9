-- uses: current_edition_keys, author_current
SELECT a.key AS author_key, a.name,
       coalesce(e.editions, 0) AS editions, coalesce(w.works, 0) AS works, coalesce(e.with_isbn, 0) AS with_isbn
FROM author_current a
LEFT JOIN (
  SELECT author_key, count(DISTINCT key) AS editions, count(DISTINCT key) FILTER (WHERE has_isbn) AS with_isbn
  FROM (SELECT key, has_isbn, unnest(author_keys) AS author_key FROM current_edition_keys)
  GROUP BY author_key
) e ON e.author_key = a.key
LEFT JOIN (
  SELECT author_key, count(DISTINCT w) AS works
  FROM (SELECT unnest(author_keys) AS author_key, work_keys FROM current_edition_keys),
       LATERAL (SELECT unnest(work_keys) AS w)
  GROUP BY author_key
) w ON w.author_key = a.key
