-- uses: bronze_books, settled_isbns
SELECT isbn FROM bronze_books
WHERE isbn IS NULL OR isbn NOT IN (SELECT isbn FROM settled_isbns)
