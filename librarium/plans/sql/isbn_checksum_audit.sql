-- uses: bronze_books
SELECT isbn, editions,
       CASE WHEN isbn = '' THEN 'empty'
            WHEN strpos(isbn, '+') > 0
              OR (strpos(isbn, 'X') > 0 AND NOT (length(isbn) = 10 AND strpos(substr(isbn, 1, 9), 'X') = 0)) THEN 'bad_chars'
            WHEN regexp_full_match(isbn, '[0-9]{13}') THEN
              CASE WHEN list_sum([(ascii(substr(isbn, i, 1)) - 48) * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END FOR i IN range(1, 14)]) % 10 = 0
                   THEN 'valid_13' ELSE 'bad_check_13' END
            WHEN regexp_full_match(isbn, '[0-9]{9}[0-9X]') THEN
              CASE WHEN list_sum([(11 - i) * CASE WHEN substr(isbn, i, 1) = 'X' THEN 10 ELSE ascii(substr(isbn, i, 1)) - 48 END FOR i IN range(1, 11)]) % 11 = 0
                   THEN 'valid_10' ELSE 'bad_check_10' END
            ELSE 'bad_length' END AS status
FROM (SELECT isbn, count(*) AS editions FROM bronze_books WHERE isbn IS NOT NULL GROUP BY isbn)
