-- uses: landed_facts, later_products
SELECT count(*) AS fact_review_rows,
    (SELECT count(*) FROM later_products) AS dim_product_rows,
    count(*) - count(price_status) AS unmatched_review_rows,
    unmatched_review_rows = 0 AS published
FROM landed_facts
LEFT JOIN later_products USING (parent_asin)
