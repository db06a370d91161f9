-- uses: edition_current, silver_books
SELECT e.key, e.isbn, e.title AS edition_title, s.title AS volume_title,
       trim(regexp_replace(lower(nfc_normalize(e.title)), '\s+', ' ', 'g'))
         = trim(regexp_replace(lower(nfc_normalize(s.title)), '\s+', ' ', 'g')) AS agree
FROM edition_current e JOIN silver_books s ON s.isbn = e.isbn
WHERE e.title IS NOT NULL AND s.title IS NOT NULL
