-- uses: silver_fact_review, silver_dim_product
SELECT 'fact_review' AS table_name,
    'category=' || category || '/review_year=' || review_year AS partition_path,
    count(*) AS row_count,
    15 AS column_count
FROM silver_fact_review
GROUP BY category, review_year
UNION ALL
SELECT 'dim_product', '', count(*), 8 FROM silver_dim_product
