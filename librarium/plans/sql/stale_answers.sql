-- uses: stored_answers
SELECT s.isbn, s.fetched_at,
       (date_diff('microsecond', s.fetched_at, m.as_of) // 86400000000)::INTEGER AS age_days
FROM stored_answers s, (SELECT max(fetched_at) AS as_of FROM lookup_responses) m
WHERE coalesce(json_type(s.body, '$.kind') <> 'NULL', false)
  AND s.fetched_at < m.as_of - INTERVAL 30 DAY
