-- uses: gold_refresh
SELECT * FROM gold_refresh
