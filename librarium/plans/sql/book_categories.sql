-- uses: silver_books
SELECT isbn, page_count, category
FROM (SELECT isbn, page_count, unnest(list_distinct(categories)) AS category FROM silver_books)
WHERE category IS NOT NULL
