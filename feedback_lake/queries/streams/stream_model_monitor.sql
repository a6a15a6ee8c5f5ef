WITH calls AS (
    SELECT DISTINCT review_id, 2 * actual_low_rating + predicted_low_rating AS cell,
        make_timestamp(epoch_us(scored_at))::DATE AS scored_on
    FROM past_predictions
    WHERE actual_low_rating IN (0, 1) AND predicted_low_rating IN (0, 1)
)
SELECT window_start,
    count(*) AS row_count,
    count(*) FILTER (cell = 0) AS true_negative,
    count(*) FILTER (cell = 1) AS false_positive,
    count(*) FILTER (cell = 2) AS false_negative,
    count(*) FILTER (cell = 3) AS true_positive,
    true_positive / greatest(true_positive + false_positive, 1) AS "precision",
    true_positive / greatest(true_positive + false_negative, 1) AS recall
FROM (SELECT cell, (scored_on - unnest(range(7))::INT)::TIMESTAMP AS window_start FROM calls)
GROUP BY window_start
