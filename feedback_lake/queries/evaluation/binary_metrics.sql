-- uses: usable_test_scores
-- The ROC area follows from the rank sum of the positive rows, with tied rows at their mean rank.
WITH ranked AS (
    SELECT *, rank() OVER (ORDER BY p) + count(*) OVER (ORDER BY p) AS twice_rank
    FROM usable_test_scores
), cells AS (
    SELECT count(*) AS n,
        count(*) FILTER (y = 0 AND p < 0.62) AS tn,
        count(*) FILTER (y = 0 AND p >= 0.62) AS fp,
        count(*) FILTER (y = 1 AND p < 0.62) AS fn,
        count(*) FILTER (y = 1 AND p >= 0.62) AS tp,
        sum(y * twice_rank) - (tp + fn) * (tp + fn + 1) AS twice_wins,
        nullif((tp + fn) * (tn + fp), 0) AS pairs
    FROM ranked
)
SELECT n AS row_count, tp + fn AS actual_positive_rows, tp + fp AS predicted_positive_rows,
    (2000000 * (tp + tn) + n) // greatest(2 * n, 1) / 1e6 AS accuracy,
    (2000000 * tp + tp + fp) // greatest(2 * (tp + fp), 1) / 1e6 AS "precision",
    (2000000 * tp + tp + fn) // greatest(2 * (tp + fn), 1) / 1e6 AS recall,
    (4000000 * tp + 2 * tp + fp + fn) // greatest(2 * (2 * tp + fp + fn), 1) / 1e6 AS f1,
    (1000000 * twice_wins + pairs) // (2 * pairs) / 1e6 AS roc_auc,
    (2000000 * greatest(tp + fn, tn + fp) + n) // greatest(2 * n, 1) / 1e6 AS baseline_accuracy,
    tn AS true_negative, fp AS false_positive, fn AS false_negative, tp AS true_positive
FROM cells
