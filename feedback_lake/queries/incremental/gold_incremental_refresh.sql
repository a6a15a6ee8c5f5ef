-- uses: gold_product_monthly
WITH first_load AS (
    SELECT parent_asin, review_month, count(DISTINCT review_id) AS reviews
    FROM valid_reviews
    WHERE ingested_at < TIMESTAMP '2023-07-01'
    GROUP BY ALL
)
SELECT parent_asin, review_month, review_count, average_rating, low_rating_count, low_rating_pct,
    helpful_vote_count, coalesce(reviews, 0) AS previous_review_count
FROM gold_product_monthly
LEFT JOIN first_load USING (parent_asin, review_month)
