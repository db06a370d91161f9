-- uses: silver_books
SELECT * FROM silver_books
