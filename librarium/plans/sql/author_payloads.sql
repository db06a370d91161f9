-- Stripped JSON payloads of author lines that hold one JSON object.
SELECT line, dump_date, j,
       json_extract_string(j, '$.key') AS key,
       CASE WHEN json_type(j, '$.revision') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.revision')::BIGINT END AS revision,
       json_extract_string(j, '$.type.key') AS type_key
FROM (
  SELECT line, dump_date,
         regexp_replace(substr(line, strpos(line, '{')), '/(?:[{}]|[\p{L}\p{N}_]*/)', '', 'g') AS j
  FROM author_dump
  WHERE strpos(line, '{') > 0
)
WHERE json_valid(j) AND json_type(j) = 'OBJECT'
