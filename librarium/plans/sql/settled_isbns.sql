-- uses: stored_answers
SELECT isbn FROM stored_answers WHERE coalesce(json_type(body, '$.kind') <> 'NULL', false)
