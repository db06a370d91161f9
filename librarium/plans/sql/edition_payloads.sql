-- Stripped JSON payloads of edition lines that hold one JSON object.
SELECT line, dump_date, j
FROM (
  SELECT line, dump_date,
         regexp_replace(substr(line, strpos(line, '{')), '/(?:[{}]|[\p{L}\p{N}_]*/)', '', 'g') AS j
  FROM edition_dump
  WHERE strpos(line, '{') > 0
)
WHERE json_valid(j) AND json_type(j) = 'OBJECT'
