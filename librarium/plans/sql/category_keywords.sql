-- uses: silver_books
SELECT * FROM (
WITH described AS (
  SELECT isbn, list_distinct(list_filter(categories, lambda c: c IS NOT NULL)) AS categories,
         list_distinct(regexp_extract_all(lower(nfc_normalize(description)), '\p{L}+')) AS words
  FROM silver_books WHERE description IS NOT NULL
),
total AS (SELECT count(*) AS n FROM described),
sizes AS (SELECT category, count(*) AS size FROM (SELECT unnest(categories) AS category FROM described) GROUP BY category),
anywhere AS (SELECT word, count(*) AS n FROM (SELECT unnest(words) AS word FROM described) GROUP BY word),
inside AS (
  SELECT category, word, count(*) AS books
  FROM (SELECT category, unnest(words) AS word FROM (SELECT unnest(categories) AS category, words FROM described))
  GROUP BY category, word
)
SELECT category, word, rank::INTEGER AS rank, books, score
FROM (
  SELECT i.category, i.word, i.books, i.books / s.size - a.n / t.n AS score,
         row_number() OVER (PARTITION BY i.category ORDER BY i.books * t.n - a.n * s.size DESC, i.word) AS rank
  FROM inside i JOIN sizes s USING (category) JOIN anywhere a USING (word), total t
  WHERE i.books * t.n > a.n * s.size
)
WHERE rank <= 20
)
