-- Versions of each book's service rating, one per run of equal observations.
SELECT isbn, average_rating, ratings_count, valid_from,
       lead(valid_from) OVER (PARTITION BY isbn ORDER BY run_id, valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY isbn ORDER BY run_id, valid_from) IS NULL AS is_current
FROM (
  SELECT isbn, run_id, fetched_at AS valid_from, average_rating, ratings_count,
         row_number() OVER w = 1
           OR average_rating IS DISTINCT FROM lag(average_rating) OVER w
           OR ratings_count IS DISTINCT FROM lag(ratings_count) OVER w AS starts
  FROM (
    SELECT isbn, run_id, fetched_at,
           CASE WHEN json_type(body, '$.items[0].volumeInfo.averageRating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN json_extract(body, '$.items[0].volumeInfo.averageRating')::DOUBLE END AS average_rating,
           CASE WHEN json_type(body, '$.items[0].volumeInfo.ratingsCount') IN ('BIGINT', 'UBIGINT')
                THEN json_extract(body, '$.items[0].volumeInfo.ratingsCount')::BIGINT END AS ratings_count
    FROM (SELECT DISTINCT * FROM lookup_responses)
    WHERE isbn IS NOT NULL AND result = 'OK' AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.items') = 'ARRAY' AND json_array_length(body, '$.items') > 0
  )
  WINDOW w AS (PARTITION BY isbn ORDER BY run_id, fetched_at)
)
WHERE starts
