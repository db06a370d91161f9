-- uses: bronze_books
SELECT * FROM bronze_books
