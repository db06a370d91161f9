-- uses: book_categories
SELECT a.category AS category_a, b.category AS category_b, count(*) AS books
FROM book_categories a JOIN book_categories b ON a.isbn = b.isbn AND a.category < b.category
GROUP BY a.category, b.category
