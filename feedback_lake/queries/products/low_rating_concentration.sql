-- uses: product_totals
SELECT parent_asin, n AS review_count, low AS low_rating_count,
    row_number() OVER worst_first AS product_rank,
    (sum(low) OVER worst_first)::BIGINT AS cumulative_low_count,
    cumulative_low_count / sum(low) OVER () AS cumulative_low_share
FROM product_totals
WHERE low > 0
WINDOW worst_first AS (ORDER BY low DESC, n, parent_asin)
