-- uses: valid_ratings
SELECT CASE WHEN grouping(y, m) = 0 THEN 'month' WHEN grouping(y, m) = 1 THEN 'year' ELSE 'total' END AS level,
       y::INTEGER AS year, m::INTEGER AS month, count(*) AS ratings, avg(stars) AS avg_rating
FROM (SELECT year(date) AS y, month(date) AS m, stars FROM valid_ratings WHERE date IS NOT NULL)
GROUP BY ROLLUP (y, m)
