-- uses: gold_model_training
WITH assignments AS (
    SELECT 'user_hash' AS scheme, user_id, split_name FROM gold_model_training
    UNION ALL
    SELECT 'temporal', user_id, ['train', 'validation', 'test'][sign(review_year - 2022) + 2]
    FROM gold_model_training
)
SELECT scheme, user_id,
    count(DISTINCT split_name)::INT AS split_count,
    count(*) FILTER (split_name = 'train') AS train_rows,
    count(*) FILTER (split_name = 'validation') AS validation_rows,
    count(*) FILTER (split_name = 'test') AS test_rows
FROM assignments
GROUP BY scheme, user_id
HAVING split_count > 1
