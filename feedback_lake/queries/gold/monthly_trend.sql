-- uses: month_totals
SELECT review_month,
    n AS review_count,
    (200 * stars + n) // (2 * n) / 100 AS average_rating,
    low AS low_rating_count,
    (20000 * low + n) // (2 * n) / 100 AS low_rating_pct,
    (20000 * verified + n) // (2 * n) / 100 AS verified_purchase_pct
FROM month_totals
ORDER BY review_month
