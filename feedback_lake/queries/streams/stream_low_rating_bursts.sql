-- uses: valid_reviews
WITH low AS (
    SELECT DISTINCT review_id, parent_asin, review_ts FROM valid_reviews WHERE rating <= 2
), gaps AS (
    SELECT *,
        review_ts - INTERVAL 168 HOUR
            > lag(review_ts) OVER (PARTITION BY parent_asin ORDER BY review_ts) AS breaks
    FROM low
), runs AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY parent_asin ORDER BY review_ts) AS run
    FROM gaps
)
SELECT parent_asin, min(review_ts) AS burst_start, max(review_ts) AS burst_end,
    count(*) AS low_rating_count
FROM runs
GROUP BY parent_asin, run
HAVING count(*) >= 3
