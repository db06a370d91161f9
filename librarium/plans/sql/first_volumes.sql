-- uses: stored_answers
SELECT isbn, fetched_at, body, json_extract(body, '$.items[0]') AS v,
       json_array_length(body, '$.items') AS n_items
FROM stored_answers
WHERE json_type(body, '$.items') = 'ARRAY' AND json_array_length(body, '$.items') > 0
