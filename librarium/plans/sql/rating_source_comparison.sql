-- uses: valid_ratings, edition_current, silver_books
SELECT isbn, dump_ratings, dump_avg, service_avg, service_count, dump_avg - service_avg AS difference
FROM (
  SELECT e.isbn, count(*) AS dump_ratings, avg(r.stars) AS dump_avg
  FROM valid_ratings r JOIN edition_current e ON e.key = r.edition_key
  WHERE r.edition_key <> '' AND e.isbn IS NOT NULL
  GROUP BY e.isbn
)
JOIN (SELECT isbn, average_rating AS service_avg, ratings_count AS service_count FROM silver_books WHERE average_rating IS NOT NULL)
USING (isbn)
