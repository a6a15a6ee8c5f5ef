-- uses: batch_score_reviews, silver_dim_product
SELECT review_id, parent_asin, product_title, store, review_ts, probability_low_rating
FROM silver_fact_review
JOIN batch_score_reviews USING (review_id, parent_asin)
LEFT JOIN silver_dim_product USING (parent_asin)
WHERE predicted_low_rating = 1
