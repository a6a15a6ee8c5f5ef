-- uses: cleaned_reviews
-- The valid rows before deduplication. copy_no is 1 for the copy that becomes the fact.
SELECT * REPLACE (rating::TINYINT AS rating),
    epoch_ms(timestamp_ms) AS review_ts,
    strftime(review_ts, '%Y-%m') AS review_month,
    year(review_ts)::SMALLINT AS review_year,
    row_number() OVER (PARTITION BY review_id ORDER BY source_row) AS copy_no
FROM cleaned_reviews
WHERE is_valid
