-- uses: bronze_books
SELECT isbn FROM bronze_books
