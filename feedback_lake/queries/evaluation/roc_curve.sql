-- uses: usable_test_scores
SELECT DISTINCT dense_rank() OVER falling AS point_no,
    p AS threshold,
    (sum(y) OVER falling)::BIGINT AS true_positive,
    (sum(1 - y) OVER falling)::BIGINT AS false_positive,
    true_positive / nullif(sum(y) OVER (), 0) AS recall,
    false_positive / nullif(sum(1 - y) OVER (), 0) AS false_positive_rate,
    true_positive / (true_positive + false_positive) AS "precision"
FROM usable_test_scores
WINDOW falling AS (ORDER BY p DESC)
