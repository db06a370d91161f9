-- uses: current_edition_records
SELECT key, title, isbn_10, isbn_13, coalesce(isbn_13, isbn_10) AS isbn, revision, dump_date
FROM current_edition_records
WHERE has_isbn
