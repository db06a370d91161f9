-- uses: valid_ratings
SELECT date, count(*) AS ratings, avg(stars) AS avg_rating
FROM valid_ratings WHERE date IS NOT NULL
GROUP BY date
