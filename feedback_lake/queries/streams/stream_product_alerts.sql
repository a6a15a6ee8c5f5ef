-- uses: valid_reviews
WITH reviews AS (
    SELECT review_id, parent_asin, date_trunc('week', review_ts)::TIMESTAMP AS week_start,
        min(rating) <= 2 AS low
    FROM valid_reviews
    GROUP BY ALL
)
SELECT parent_asin, week_start, count(*) AS review_count, count(*) FILTER (low) AS low_rating_count
FROM reviews
GROUP BY parent_asin, week_start
HAVING low_rating_count >= 3 AND 2 * low_rating_count >= review_count
