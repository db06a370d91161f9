-- uses: valid_ratings
SELECT year, work_key, ratings, rank
FROM (
  SELECT year, work_key, ratings, rank() OVER (PARTITION BY year ORDER BY ratings DESC)::INTEGER AS rank
  FROM (
    SELECT year(date)::INTEGER AS year, work_key, count(*) AS ratings
    FROM valid_ratings WHERE date IS NOT NULL AND work_key IS NOT NULL
    GROUP BY 1, 2
  )
)
WHERE rank <= 10
