-- Distinct history rows with the flags every history query needs.
SELECT *,
       CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object,
       CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
            THEN coalesce(json_type(body, '$.kind') <> 'NULL', false) ELSE false END AS has_kind,
       CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AND json_type(body, '$.items') = 'ARRAY'
            THEN json_array_length(body, '$.items') END AS n_items
FROM (SELECT DISTINCT * FROM lookup_responses)
