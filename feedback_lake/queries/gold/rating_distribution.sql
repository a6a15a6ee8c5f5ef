-- uses: silver_fact_review
WITH ratings AS (
    SELECT rating, count(*) AS n, sum(text_length) AS characters,
        count(*) FILTER (verified_purchase) AS verified,
        (SELECT count(*) FROM silver_fact_review) AS facts
    FROM silver_fact_review
    GROUP BY rating
)
SELECT rating,
    n AS review_count,
    (20000 * n + facts) // (2 * facts) / 100 AS pct_reviews,
    (20 * characters + n) // (2 * n) / 10 AS avg_text_length,
    (20000 * verified + n) // (2 * n) / 100 AS pct_verified
FROM ratings
ORDER BY rating
