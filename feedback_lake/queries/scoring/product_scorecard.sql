-- uses: batch_score_reviews, silver_dim_product
WITH reviews AS (
    SELECT *, review_ts > max(review_ts) OVER (PARTITION BY parent_asin) - INTERVAL 90 DAY AS recent
    FROM silver_fact_review
    JOIN batch_score_reviews USING (review_id, parent_asin)
)
SELECT parent_asin, product_title,
    count(*) AS review_count,
    count(*) FILTER (verified_purchase) / count(*) AS verified_share,
    avg(probability_low_rating) AS average_probability,
    count(*) FILTER (recent) AS recent_review_count,
    avg((rating <= 2)::INT) FILTER (recent) AS recent_low_share,
    avg((rating <= 2)::INT) FILTER (NOT recent) AS earlier_low_share,
    first(review_id ORDER BY probability_low_rating DESC, review_id) AS riskiest_review_id,
    first(review_text ORDER BY probability_low_rating DESC, review_id) AS riskiest_review_text
FROM reviews
JOIN silver_dim_product USING (parent_asin)
GROUP BY parent_asin, product_title
HAVING count(*) >= 5
