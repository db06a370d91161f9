-- uses: valid_ratings
SELECT work_key, month, month_ratings,
       sum(month_ratings) OVER w AS trailing_ratings,
       sum(s) OVER w / sum(month_ratings) OVER w AS trailing_avg
FROM (
  SELECT work_key, date_trunc('month', date)::DATE AS month, count(*) AS month_ratings, sum(stars) AS s,
         year(date_trunc('month', date)) * 12 + month(date_trunc('month', date)) AS idx
  FROM valid_ratings
  WHERE date IS NOT NULL AND work_key IS NOT NULL
  GROUP BY work_key, date_trunc('month', date)
)
WINDOW w AS (PARTITION BY work_key ORDER BY idx RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
