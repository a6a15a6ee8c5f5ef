-- uses: product_totals, silver_dim_product
WITH spread AS (
    SELECT *, 1.96::DOUBLE AS z, z * sqrt(low * (n - low) / n + z * z / 4) AS margin
    FROM product_totals
)
SELECT parent_asin, main_category, n AS review_count, low AS low_rating_count,
    abs(round((low + z * z / 2 - margin) / (n + z * z), 6)) AS rate_lower,
    round((low + z * z / 2 + margin) / (n + z * z), 6) AS rate_upper,
    row_number() OVER (PARTITION BY main_category ORDER BY rate_lower DESC, n DESC, parent_asin)
        AS category_rank
FROM spread
JOIN silver_dim_product USING (parent_asin)
