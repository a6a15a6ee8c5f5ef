-- uses: silver_fact_review
SELECT review_month, rating,
    count(*) AS review_count,
    count(*) FILTER (verified_purchase) AS verified_review_count,
    avg(helpful_vote) AS average_helpful_votes,
    avg(text_length) AS average_text_length
FROM silver_fact_review
GROUP BY ALL
