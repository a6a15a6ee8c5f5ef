-- uses: gold_rating_monthly, gold_product_monthly, gold_model_training
WITH measures AS (
    SELECT (SELECT count(*) FROM silver_fact_review) AS fact_rows,
        (SELECT coalesce(sum(review_count), 0)::BIGINT FROM gold_rating_monthly)
            AS rating_aggregate_review_rows,
        (SELECT coalesce(sum(list_sum(list_value(*COLUMNS('_star_count$')))), 0)::BIGINT
            FROM gold_rating_monthly) AS rating_star_count_rows,
        (SELECT coalesce(sum(review_count), 0)::BIGINT FROM gold_product_monthly)
            AS product_aggregate_review_rows,
        count(*) AS training_rows,
        count(DISTINCT review_id) AS distinct_training_review_ids,
        count(*) - count(*) FILTER (
            '' NOT IN (review_id, user_id, parent_asin, review_text) AND rating IN (1, 2, 3, 4, 5)
            AND low_rating IN (0, 1) AND split_name IN ('train', 'validation', 'test')
        ) AS missing_training_fields,
        count(*) FILTER (low_rating <> (rating <= 2)::INT) AS invalid_low_rating_labels,
        (SELECT count(*) FROM (
            SELECT user_id FROM gold_model_training
            GROUP BY user_id HAVING min(split_name) <> max(split_name)
        )) AS users_in_multiple_splits,
        count(*) FILTER (split_name = 'train') AS train_rows,
        count(*) FILTER (split_name = 'validation') AS validation_rows,
        count(*) FILTER (split_name = 'test') AS test_rows
    FROM gold_model_training
)
SELECT *,
    list_unique([
        fact_rows, rating_aggregate_review_rows, rating_star_count_rows,
        product_aggregate_review_rows, training_rows, distinct_training_review_ids
    ]) = 1
    AND missing_training_fields + invalid_low_rating_labels + users_in_multiple_splits = 0
    AND least(train_rows, validation_rows, test_rows) > 0 AS passed
FROM measures
