-- uses: valid_ratings
SELECT rank, work_key, ratings, avg_rating
FROM (
  SELECT row_number() OVER (ORDER BY avg_rating DESC, ratings DESC, work_key ASC)::INTEGER AS rank, *
  FROM (
    SELECT work_key, count(*) AS ratings, avg(stars) AS avg_rating
    FROM valid_ratings WHERE work_key IS NOT NULL
    GROUP BY work_key
    HAVING count(*) >= 20
  )
)
WHERE rank <= 100
