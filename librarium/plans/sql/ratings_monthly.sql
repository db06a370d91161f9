-- uses: valid_ratings
SELECT date_trunc('month', date)::DATE AS month, count(*) AS ratings, avg(stars) AS avg_rating,
       count(DISTINCT work_key) AS works
FROM valid_ratings
WHERE date IS NOT NULL
GROUP BY 1
