-- uses: silver_dim_product
WITH sliced AS (
    SELECT unnest(['main_category', 'price_status']) AS slice_by,
        unnest([main_category, price_status]) AS slice_value,
        2 * actual_low_rating + predicted_low_rating AS cell
    FROM past_predictions
    JOIN silver_dim_product USING (parent_asin)
    WHERE actual_low_rating IN (0, 1) AND predicted_low_rating IN (0, 1)
)
SELECT slice_by, slice_value,
    count(*) AS row_count,
    count(*) FILTER (cell = 0) AS true_negative,
    count(*) FILTER (cell = 1) AS false_positive,
    count(*) FILTER (cell = 2) AS false_negative,
    count(*) FILTER (cell = 3) AS true_positive,
    true_positive / greatest(true_positive + false_positive, 1) AS "precision",
    true_positive / greatest(true_positive + false_negative, 1) AS recall,
    false_positive / greatest(false_positive + true_negative, 1) AS false_positive_rate
FROM sliced
GROUP BY slice_by, slice_value
