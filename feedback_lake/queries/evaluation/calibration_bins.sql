-- uses: usable_validation_scores
WITH bins AS (
    SELECT job_name, least(9, floor(10 * p))::INT AS bin_no, count(*) AS row_count,
        avg(p) AS average_probability, avg(y) AS observed_low_rate
    FROM usable_validation_scores
    GROUP BY ALL
)
SELECT *,
    (SELECT avg((p - y) * (p - y)) FROM usable_validation_scores WHERE job_name = bins.job_name)
        AS brier_score,
    sum(row_count * abs(average_probability - observed_low_rate)) OVER run / sum(row_count) OVER run
        AS calibration_error
FROM bins
WINDOW run AS (PARTITION BY job_name)
