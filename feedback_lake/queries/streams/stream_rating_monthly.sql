-- uses: gold_rating_monthly
SELECT * FROM gold_rating_monthly
