-- uses: silver_fact_review
-- Odd steps estimate product effects and even steps reviewer effects.
WITH RECURSIVE ratings AS (
    SELECT parent_asin, user_id, rating, avg(rating) OVER () AS mean FROM silver_fact_review
), links AS (
    SELECT 0 AS parity, user_id AS source, parent_asin AS target, rating - mean AS excess
    FROM ratings
    UNION ALL
    SELECT 1, parent_asin, user_id, rating - mean FROM ratings
), effects AS (
    SELECT DISTINCT 0 AS step, user_id AS holder, 0::DOUBLE AS effect FROM ratings
    UNION ALL
    SELECT step + 1, target, sum(excess - effect) / (count(*) + 5)
    FROM effects
    JOIN links ON source = holder AND parity = step % 2
    WHERE step < 19
    GROUP BY step, target
)
SELECT parent_asin, count(*) AS review_count, avg(rating) AS average_rating,
    any_value(mean + effect) AS adjusted_rating
FROM ratings
JOIN effects ON holder = parent_asin AND step = 19
GROUP BY parent_asin
