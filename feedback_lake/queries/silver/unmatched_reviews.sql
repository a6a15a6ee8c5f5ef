-- uses: silver_fact_review, silver_dim_product
SELECT review_id, parent_asin, asin, user_id, review_ts
FROM silver_fact_review
ANTI JOIN silver_dim_product USING (parent_asin)
