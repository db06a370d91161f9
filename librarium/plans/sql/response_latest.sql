-- uses: stored_answers, history_rows
SELECT s.isbn, s.run_id, s.fetched_at,
       json_extract_string(s.body, '$.kind') AS kind,
       CASE WHEN json_type(s.body, '$.totalItems') IN ('BIGINT', 'UBIGINT') THEN json_extract(s.body, '$.totalItems')::BIGINT END AS total_items,
       CASE WHEN json_type(s.body, '$.items') = 'ARRAY' THEN json_array_length(s.body, '$.items')::INTEGER END AS n_items,
       a.attempts
FROM stored_answers s
JOIN (SELECT isbn, count(*) AS attempts FROM history_rows WHERE isbn IS NOT NULL GROUP BY isbn) a USING (isbn)
