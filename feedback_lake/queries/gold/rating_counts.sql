-- uses: silver_fact_review
SELECT rating, count(*) AS review_count FROM silver_fact_review GROUP BY ALL ORDER BY ALL
