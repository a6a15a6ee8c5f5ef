-- uses: silver_fact_review, silver_dim_product
SELECT count(*) AS review_rows,
    count(price_status) AS matched_review_rows,
    review_rows - matched_review_rows AS unmatched_review_rows,
    (20000 * matched_review_rows + review_rows) // nullif(2 * review_rows, 0) / 100
        AS metadata_join_coverage_pct
FROM silver_fact_review
LEFT JOIN silver_dim_product USING (parent_asin)
