-- uses: history_rows, settled_isbns
SELECT isbn,
       count(*) AS attempts,
       count(*) FILTER (WHERE result = 'Error' OR NOT has_kind) AS failures,
       max(fetched_at) AS last_fetched_at
FROM history_rows
WHERE isbn IS NOT NULL AND isbn NOT IN (SELECT isbn FROM settled_isbns)
GROUP BY isbn
