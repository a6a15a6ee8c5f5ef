-- uses: silver_dim_product, later_products
SELECT fresh.*,
    CASE
        WHEN earlier.parent_asin IS NULL THEN 'inserted'
        WHEN fresh IS NOT DISTINCT FROM earlier THEN 'unchanged'
        ELSE 'updated'
    END AS change_type,
    earlier.price AS previous_price
FROM later_products fresh
LEFT JOIN silver_dim_product earlier ON earlier.parent_asin = fresh.parent_asin
UNION ALL
SELECT *, 'kept', price FROM silver_dim_product ANTI JOIN later_products USING (parent_asin)
