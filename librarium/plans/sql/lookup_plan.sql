-- uses: lookup_requests, failure_holdback, edition_current, valid_ratings
SELECT isbn, ratings, place, ((place - 1) // 1000 + 1)::INTEGER AS day
FROM (
  SELECT isbn, ratings, row_number() OVER (ORDER BY ratings DESC, isbn) AS place
  FROM (
    SELECT q.isbn, count(r.stars) AS ratings
    FROM lookup_requests q
    LEFT JOIN edition_current e ON e.isbn = q.isbn
    LEFT JOIN valid_ratings r ON r.edition_key = e.key
    WHERE q.isbn NOT IN (SELECT isbn FROM failure_holdback)
    GROUP BY q.isbn
  )
)
