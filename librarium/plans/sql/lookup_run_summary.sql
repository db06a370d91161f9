-- uses: history_rows
SELECT run_id,
       count(*) AS rows,
       count(DISTINCT isbn) AS isbns,
       count(*) FILTER (WHERE result = 'OK') AS ok,
       count(*) FILTER (WHERE result = 'Error') AS errors,
       count(*) FILTER (WHERE result = 'OK' AND NOT has_kind) AS no_kind,
       count(*) FILTER (WHERE result = 'OK' AND has_kind AND coalesce(n_items, 0) > 0) AS matched,
       min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM history_rows
GROUP BY run_id
