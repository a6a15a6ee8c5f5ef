-- uses: product_totals, silver_dim_product
SELECT parent_asin, product_title, main_category, price,
    n AS review_count,
    (200 * stars + n) // (2 * n) / 100 AS sampled_average_rating,
    (20000 * low + n) // (2 * n) / 100 AS low_rating_pct,
    (200 * votes + sign(votes) * n) // (2 * n) / 100 AS average_helpful_votes
FROM product_totals
JOIN silver_dim_product USING (parent_asin)
WHERE n >= 5
ORDER BY low_rating_pct DESC, n DESC, parent_asin
