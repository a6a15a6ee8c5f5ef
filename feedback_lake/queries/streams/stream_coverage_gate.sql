-- uses: silver_fact_review, silver_dim_product
SELECT review_id, parent_asin, review_ts,
    CASE WHEN price_status IS NULL THEN 'waiting' ELSE 'released' END AS gate_status
FROM silver_fact_review
LEFT JOIN silver_dim_product USING (parent_asin)
