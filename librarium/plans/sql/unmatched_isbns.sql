-- uses: stored_answers
SELECT isbn,
       CASE WHEN json_type(body, '$.totalItems') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.totalItems')::BIGINT END AS total_items,
       coalesce(json_type(body, '$.items') = 'ARRAY' AND json_array_length(body, '$.items') = 0, false) AS has_empty_items,
       fetched_at
FROM stored_answers
WHERE coalesce(json_type(body, '$.kind') <> 'NULL', false)
  AND NOT coalesce(json_type(body, '$.items') = 'ARRAY' AND json_array_length(body, '$.items') > 0, false)
