-- uses: bronze_ratings
SELECT work_key, edition_key, rating, date, rating::INTEGER AS stars
FROM bronze_ratings
WHERE rating IN ('1', '2', '3', '4', '5')
