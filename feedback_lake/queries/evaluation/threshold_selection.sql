-- uses: usable_validation_scores
SELECT job_name, threshold_pct,
    count(*) FILTER (y = 1 AND p >= threshold_pct / 100) AS true_positive,
    count(*) FILTER (y = 0 AND p >= threshold_pct / 100) AS false_positive,
    count(*) FILTER (y = 1 AND p < threshold_pct / 100) AS false_negative,
    2 * true_positive / greatest(2 * true_positive + false_positive + false_negative, 1) AS f1,
    row_number() OVER (
        PARTITION BY job_name ORDER BY f1 DESC, abs(threshold_pct - 50), threshold_pct
    ) = 1 AS selected
FROM (SELECT *, unnest(range(5, 96))::INT AS threshold_pct FROM usable_validation_scores)
GROUP BY job_name, threshold_pct
