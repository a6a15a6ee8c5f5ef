-- uses: product_month_totals, silver_dim_product
SELECT review_month, review_year, parent_asin, product_title, main_category, store, price,
    price_status,
    n AS review_count,
    (20000 * stars + n) // (2 * n) / 10000 AS average_rating,
    low AS low_rating_count,
    (2000000 * low + n) // (2 * n) / 10000 AS low_rating_pct,
    verified AS verified_purchase_count,
    (20000 * votes + sign(votes) * n) // (2 * n) / 10000 AS average_helpful_votes,
    votes::BIGINT AS helpful_vote_count
FROM product_month_totals
JOIN silver_dim_product USING (parent_asin)
