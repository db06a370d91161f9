-- uses: bronze_books
SELECT key, isbn_10, isbn_13,
       isbn_13 = stem || ((10 - list_sum([(ascii(substr(stem, i, 1)) - 48) * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END FOR i IN range(1, 13)]) % 10) % 10)::VARCHAR AS consistent
FROM (
  SELECT *, '978' || substr(isbn_10, 1, 9) AS stem
  FROM bronze_books
  WHERE regexp_full_match(isbn_10, '[0-9]{9}[0-9X]') AND regexp_full_match(isbn_13, '[0-9]{13}')
)
