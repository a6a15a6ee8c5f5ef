-- uses: silver_fact_review
SELECT count(*) AS review_rows,
    count(DISTINCT review_id) AS distinct_review_ids,
    count(*) - count(nullif(review_id, '')) AS missing_review_id,
    count(*) - count(nullif(parent_asin, '')) AS missing_parent_asin,
    count(*) - count(nullif(user_id, '')) AS missing_user_id,
    count(*) - count(nullif(review_text, '')) AS empty_review_text,
    count(*) FILTER (rating < 1 OR rating > 5) AS invalid_rating,
    count(*) - count(review_ts) AS missing_review_ts,
    min(review_ts) AS earliest_review,
    max(review_ts) AS latest_review
FROM silver_fact_review
