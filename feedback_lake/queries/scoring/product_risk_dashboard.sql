-- uses: silver_dim_product
-- Probabilities are summed as whole multiples of 1e-14, so that exact halves are rounded up.
WITH totals AS (
    SELECT parent_asin, count(*) AS n,
        sum(actual_low_rating) AS actual, count(actual_low_rating) AS actual_n,
        sum(predicted_low_rating) AS predicted, count(predicted_low_rating) AS predicted_n,
        sum(TRY_CAST(probability_low_rating * 1e14 AS BIGINT)) AS score,
        count(*) FILTER (isfinite(probability_low_rating)) * 10000000000::HUGEINT AS score_n
    FROM past_predictions
    GROUP BY parent_asin
)
SELECT parent_asin, product_title, main_category, store, price, price_status,
    n AS test_review_count,
    actual::BIGINT AS actual_low_rating_count,
    predicted::BIGINT AS predicted_low_rating_count,
    (20000 * actual + actual_n) // (2 * actual_n) / 100 AS actual_low_rating_pct,
    (20000 * predicted + predicted_n) // (2 * predicted_n) / 100 AS predicted_low_rating_pct,
    (2 * score + score_n) // (2 * score_n) / 10000 AS average_low_rating_probability
FROM totals
JOIN silver_dim_product USING (parent_asin)
WHERE n >= 3
ORDER BY average_low_rating_probability DESC NULLS LAST, n DESC, parent_asin
