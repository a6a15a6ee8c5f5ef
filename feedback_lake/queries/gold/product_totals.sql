-- uses: silver_fact_review
SELECT parent_asin,
    count(*) AS n,
    sum(rating) AS stars,
    count(*) FILTER (rating <= 2) AS low,
    sum(helpful_vote) AS votes
FROM silver_fact_review
GROUP BY ALL
