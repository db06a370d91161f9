SELECT isbn, run_id, fetched_at, body
FROM (
  SELECT isbn, run_id, fetched_at, body,
         row_number() OVER (PARTITION BY isbn ORDER BY run_id DESC, fetched_at DESC, body DESC) AS rn
  FROM lookup_responses
  WHERE isbn IS NOT NULL AND result = 'OK' AND json_valid(body) AND json_type(body) = 'OBJECT'
)
WHERE rn = 1
