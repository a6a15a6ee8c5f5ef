-- uses: batch_score_reviews, silver_dim_product
SELECT review_id, store, review_month,
    (row_number() OVER (
        PARTITION BY store, review_month
        ORDER BY probability_low_rating DESC, helpful_vote DESC, review_id
    ))::INT AS queue_position,
    parent_asin, product_title, probability_low_rating, review_text
FROM silver_fact_review
JOIN batch_score_reviews USING (review_id, parent_asin)
LEFT JOIN silver_dim_product USING (parent_asin)
WHERE predicted_low_rating = 1
QUALIFY queue_position <= 10
