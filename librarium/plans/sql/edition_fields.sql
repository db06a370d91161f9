-- uses: edition_payloads
SELECT line, dump_date, j,
       json_extract_string(j, '$.key') AS key,
       json_extract_string(j, '$.title') AS title,
       CASE WHEN json_type(j, '$.revision') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.revision')::BIGINT END AS revision,
       json_extract_string(j, '$.type.key') AS type_key,
       coalesce(json_type(j, '$.isbn_10') = 'ARRAY' AND json_array_length(j, '$.isbn_10') > 0, false)
         OR coalesce(json_type(j, '$.isbn_13') = 'ARRAY' AND json_array_length(j, '$.isbn_13') > 0, false) AS has_isbn,
       regexp_replace(CASE WHEN json_type(j, '$.isbn_10') = 'ARRAY' THEN json_extract_string(j, '$.isbn_10[0]') END, '[^0-9X+]', '', 'g') AS isbn_10,
       regexp_replace(CASE WHEN json_type(j, '$.isbn_13') = 'ARRAY' THEN json_extract_string(j, '$.isbn_13[0]') END, '[^0-9X+]', '', 'g') AS isbn_13
FROM edition_payloads
