-- uses: gold_model_training
SELECT split_name,
    count(review_id) AS row_count,
    count(DISTINCT user_id) AS reviewer_count,
    count(*) FILTER (low_rating = 1) AS low_rating_rows,
    row_count - count(nullif(trim(review_text), '')) AS empty_text_rows,
    row_count - count(*) FILTER (low_rating IN (0, 1)) AS invalid_label_rows,
    row_count / nullif(2 * low_rating_rows, 0) AS low_weight,
    row_count / nullif(2 * count(*) FILTER (low_rating = 0), 0) AS other_weight,
    low_weight + other_weight IS NOT NULL AND empty_text_rows + invalid_label_rows = 0 AS usable
FROM (SELECT unnest(['train', 'validation', 'test']) AS split_name)
LEFT JOIN gold_model_training USING (split_name)
GROUP BY split_name
