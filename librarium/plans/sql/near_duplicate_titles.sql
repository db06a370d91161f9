-- uses: current_edition_records
SELECT e.key, e.title, e.work_key, e.group_key, g.group_titles, g.group_editions, g.group_works
FROM (
  SELECT key, json_extract_string(j, '$.title') AS title,
         CASE WHEN json_type(j, '$.works') = 'ARRAY' THEN json_extract_string(j, '$.works[0].key') END AS work_key,
         trim(regexp_replace(lower(nfc_normalize(json_extract_string(j, '$.title'))), '[^\p{L}\p{N}]+', ' ', 'g')) AS group_key
  FROM current_edition_records
  WHERE json_extract_string(j, '$.title') IS NOT NULL
) e
JOIN (
  SELECT group_key, count(DISTINCT title) AS group_titles, count(*) AS group_editions, count(DISTINCT work_key) AS group_works
  FROM (
    SELECT json_extract_string(j, '$.title') AS title,
           CASE WHEN json_type(j, '$.works') = 'ARRAY' THEN json_extract_string(j, '$.works[0].key') END AS work_key,
           trim(regexp_replace(lower(nfc_normalize(json_extract_string(j, '$.title'))), '[^\p{L}\p{N}]+', ' ', 'g')) AS group_key
    FROM current_edition_records
    WHERE json_extract_string(j, '$.title') IS NOT NULL
  )
  WHERE group_key <> ''
  GROUP BY group_key
  HAVING count(DISTINCT work_key) >= 2
) g USING (group_key)
