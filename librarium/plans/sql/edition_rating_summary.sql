-- uses: valid_ratings
SELECT edition_key, count(*) AS ratings, avg(stars) AS avg_rating, count(DISTINCT work_key) AS works
FROM valid_ratings
WHERE edition_key IS NOT NULL AND edition_key <> ''
GROUP BY edition_key
