-- uses: reviewer_splits
WITH versions AS (
    SELECT version_no, split_name, review_id, arg_min(rating, source_row) AS stars,
        version_no = 1 OR min(ingested_at) >= TIMESTAMP '2023-01-01' AS added
    FROM (SELECT *, unnest([1, 2]) AS version_no FROM valid_reviews)
    JOIN reviewer_splits USING (user_id)
    WHERE version_no = 2 OR ingested_at < TIMESTAMP '2023-01-01'
    GROUP BY version_no, split_name, review_id
), labels AS (
    SELECT version_no, unnest(['train', 'validation', 'test']) AS split_name
    FROM (SELECT unnest([1, 2]) AS version_no)
)
SELECT version_no, split_name,
    count(review_id) AS row_count,
    count(*) FILTER (stars <= 2) AS low_rating_rows,
    count(*) FILTER (added) AS added_rows,
    coalesce(bit_xor(('0x' || sha256(review_id || '|' || stars)[:15])::BIGINT), 0) AS content_digest
FROM labels
LEFT JOIN versions USING (version_no, split_name)
GROUP BY version_no, split_name
