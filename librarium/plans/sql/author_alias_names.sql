-- uses: current_author_records
SELECT author_key, alias, CASE min(rank) WHEN 1 THEN 'name' WHEN 2 THEN 'personal_name' ELSE 'alternate' END AS source
FROM (
  SELECT key AS author_key, json_extract_string(j, '$.name') AS alias, 1 AS rank FROM current_author_records
  UNION ALL
  SELECT key, json_extract_string(j, '$.personal_name'), 2 FROM current_author_records
  UNION ALL
  SELECT key, unnest(CASE WHEN json_type(j, '$.alternate_names') = 'ARRAY' THEN json_extract_string(j, '$.alternate_names[*]') END), 3
  FROM current_author_records
)
WHERE alias IS NOT NULL
GROUP BY author_key, alias
