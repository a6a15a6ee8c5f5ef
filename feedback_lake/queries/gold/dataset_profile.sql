-- uses: silver_fact_review, silver_dim_product
SELECT count(*) AS review_count,
    count(DISTINCT parent_asin) FILTER (price_status IS NOT NULL) AS matched_product_count,
    count(DISTINCT user_id) AS reviewer_count,
    count(*) FILTER (rating <= 2) AS low_rating_count,
    (20000 * low_rating_count + review_count) // nullif(2 * review_count, 0) / 100
        AS low_rating_pct,
    (20000 * count(*) FILTER (verified_purchase) + count(*)) // nullif(2 * count(*), 0) / 100
        AS verified_purchase_pct,
    min(review_year) AS first_year,
    max(review_year) AS last_year
FROM silver_fact_review
LEFT JOIN silver_dim_product USING (parent_asin)
