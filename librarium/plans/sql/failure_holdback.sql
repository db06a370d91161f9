-- uses: history_rows
SELECT isbn, count(*) AS streak,
       arg_max(error, run_id::HUGEINT * 10000000000000000000 + epoch_us(fetched_at)) FILTER (WHERE result = 'Error') AS last_error
FROM (
  SELECT h.*,
         (result = 'Error' OR NOT has_kind) AS fail,
         max(CASE WHEN NOT (result = 'Error' OR NOT has_kind) THEN run_id::HUGEINT * 10000000000000000000 + epoch_us(fetched_at) END)
           OVER (PARTITION BY isbn) AS last_ok
  FROM history_rows h
  WHERE isbn IS NOT NULL
)
WHERE fail AND (last_ok IS NULL OR run_id::HUGEINT * 10000000000000000000 + epoch_us(fetched_at) > last_ok)
GROUP BY isbn
HAVING count(*) >= 3
