-- uses: month_totals
-- (2 * 10^d * a + b) // (2 * b) / 10^d is a / b rounded half up to d decimals, in integers.
SELECT review_month, review_year,
    n AS review_count,
    (20000 * stars + n) // (2 * n) / 10000 AS average_rating,
    low AS low_rating_count,
    (2000000 * low + n) // (2 * n) / 10000 AS low_rating_pct,
    coalesce(by_rating[1], 0)::BIGINT AS one_star_count,
    coalesce(by_rating[2], 0)::BIGINT AS two_star_count,
    coalesce(by_rating[3], 0)::BIGINT AS three_star_count,
    coalesce(by_rating[4], 0)::BIGINT AS four_star_count,
    coalesce(by_rating[5], 0)::BIGINT AS five_star_count,
    verified AS verified_purchase_count,
    (2000000 * verified + n) // (2 * n) / 10000 AS verified_purchase_pct,
    votes::BIGINT AS helpful_vote_count
FROM month_totals
