-- uses: review_records
SELECT line_no,
    record IS NULL AS malformed,
    CASE WHEN regexp_full_match(record ->> 'rating', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(record ->> 'rating' AS DOUBLE) END AS rating,
    record ->> 'title' AS title,
    record ->> 'text' AS text,
    record ->> 'asin' AS asin,
    record ->> 'parent_asin' AS parent_asin,
    record ->> 'user_id' AS user_id,
    CASE WHEN regexp_full_match(record ->> 'timestamp', '[+-]?\d+')
        THEN TRY_CAST(record ->> 'timestamp' AS BIGINT) END AS timestamp_ms,
    CASE WHEN regexp_full_match(record ->> 'helpful_vote', '[+-]?\d+')
        THEN TRY_CAST(record ->> 'helpful_vote' AS BIGINT) END AS helpful_vote,
    CASE record ->> 'verified_purchase' WHEN 'true' THEN true WHEN 'false' THEN false END
        AS verified_purchase
FROM review_records
WHERE is_data
