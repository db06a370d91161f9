-- uses: current_edition_keys
SELECT p.publisher, count(DISTINCT p.key) AS editions, count(DISTINCT w.w) AS works
FROM (SELECT key, unnest(publishers) AS publisher FROM current_edition_keys) p
LEFT JOIN (SELECT key, unnest(work_keys) AS w FROM current_edition_keys) w ON w.key = p.key
WHERE p.publisher IS NOT NULL
GROUP BY p.publisher
