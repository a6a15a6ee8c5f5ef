-- uses: usable_validation_scores
WITH calls AS (
    SELECT DISTINCT job_name, review_id, y, (p >= 0.62)::INT AS flag FROM usable_validation_scores
), runs AS (
    SELECT job_name, lag(job_name) OVER (ORDER BY job_name) AS previous_job_name
    FROM calls
    GROUP BY job_name
), shared AS (
    SELECT now.job_name, past.job_name AS previous_job_name, y, now.flag, past.flag AS previous_flag
    FROM calls now
    JOIN calls past USING (review_id, y)
)
SELECT job_name, previous_job_name,
    count(y) AS shared_reviews,
    count(*) FILTER (flag = y AND previous_flag <> y) AS fixed_reviews,
    count(*) FILTER (flag <> y AND previous_flag = y) AS broken_reviews,
    coalesce(2 * sum(flag * y) / nullif(sum(flag + y), 0), 0) AS f1,
    coalesce(2 * sum(previous_flag * y) / nullif(sum(previous_flag + y), 0), 0) AS previous_f1,
    coalesce(sum(flag * y) / nullif(sum(y), 0), 0) AS recall,
    coalesce(sum(previous_flag * y) / nullif(sum(y), 0), 0) AS previous_recall,
    f1 > previous_f1 AND recall >= previous_recall AS approved
FROM runs
LEFT JOIN shared USING (job_name, previous_job_name)
WHERE previous_job_name IS NOT NULL
GROUP BY job_name, previous_job_name
