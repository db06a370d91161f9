-- uses: edition_fields
SELECT key, title, isbn_10, isbn_13, coalesce(isbn_13, isbn_10) AS isbn
FROM edition_fields
WHERE has_isbn
