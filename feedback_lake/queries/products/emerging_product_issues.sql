-- uses: product_month_totals
SELECT parent_asin, now.review_month,
    now.n AS review_count,
    now.low AS low_rating_count,
    sum(past.n)::BIGINT AS baseline_review_count,
    sum(past.low)::BIGINT AS baseline_low_count,
    now.low / now.n - baseline_low_count / baseline_review_count AS share_rise
FROM product_month_totals now
JOIN product_month_totals past USING (parent_asin)
WHERE date_diff('month', (past.review_month || '-01')::DATE, (now.review_month || '-01')::DATE)
    BETWEEN 1 AND 6
GROUP BY parent_asin, now.review_month, now.n, now.low
HAVING now.n >= 5 AND sum(past.n) >= 5
    AND 5 * (now.low * sum(past.n) - sum(past.low) * now.n) >= now.n * sum(past.n)
