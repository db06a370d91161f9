-- uses: edition_fields
SELECT line, dump_date, 'no_json' AS reason FROM edition_dump WHERE strpos(line, '{') = 0
UNION ALL
SELECT line, dump_date, 'bad_json' AS reason
FROM (
  SELECT line, dump_date,
         regexp_replace(substr(line, strpos(line, '{')), '/(?:[{}]|[\p{L}\p{N}_]*/)', '', 'g') AS j
  FROM edition_dump WHERE strpos(line, '{') > 0
)
WHERE NOT CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END
UNION ALL
SELECT line, dump_date, 'no_isbn' AS reason FROM edition_fields WHERE NOT has_isbn
