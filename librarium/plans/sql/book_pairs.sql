-- uses: silver_books
SELECT b.*, a.author, c.category
FROM silver_books b,
     LATERAL (SELECT unnest(b.authors) AS author) a,
     LATERAL (SELECT unnest(b.categories) AS category) c
