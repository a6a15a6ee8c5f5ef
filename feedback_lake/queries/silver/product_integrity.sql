-- uses: silver_dim_product
SELECT count(*) AS product_rows,
    count(DISTINCT parent_asin) AS distinct_parent_asins,
    count(*) - count(nullif(parent_asin, '')) AS missing_parent_asin,
    count(*) - count(nullif(product_title, '')) AS missing_product_title,
    count(*) - count(nullif(main_category, '')) AS missing_main_category,
    count(*) FILTER (price_status = 'valid') AS valid_price_rows,
    count(*) FILTER (price_status = 'missing') AS missing_price_rows,
    count(*) FILTER (price_status = 'invalid') AS invalid_price_rows,
    count(*) FILTER (price < 0) AS negative_price_rows
FROM silver_dim_product
