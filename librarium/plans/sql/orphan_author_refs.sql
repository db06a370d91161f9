-- uses: edition_payloads, author_current
SELECT author_key, count(DISTINCT ekey) AS editions
FROM (
  SELECT json_extract_string(j, '$.key') AS ekey, unnest(CASE WHEN json_type(j, '$.authors') = 'ARRAY' THEN list_distinct(list_filter(list_transform(json_extract(j, '$.authors[*]'), lambda a: json_extract_string(a, '$.key')), lambda x: x IS NOT NULL)) END) AS author_key
  FROM edition_payloads
)
WHERE author_key IS NOT NULL AND author_key NOT IN (SELECT key FROM author_current)
GROUP BY author_key
