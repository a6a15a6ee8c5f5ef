-- uses: silver_fact_review
SELECT review_month, review_year,
    count(*) AS n,
    sum(rating) AS stars,
    count(*) FILTER (rating <= 2) AS low,
    count(*) FILTER (verified_purchase) AS verified,
    sum(helpful_vote) AS votes,
    histogram(rating) AS by_rating
FROM silver_fact_review
GROUP BY ALL
