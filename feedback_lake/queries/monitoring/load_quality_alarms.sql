-- uses: valid_reviews
SELECT strftime(raw.ingested_at, '%Y-%m') AS load_month,
    count(*) AS row_count,
    count(*) - count(copy_no) AS rejected_rows,
    count(*) FILTER (copy_no = 1) AS accepted_rows,
    count(*) FILTER (copy_no > 1) AS duplicate_rows,
    count(*) FILTER (copy_no = 1 AND raw.ingested_at > review_ts + INTERVAL 72 HOUR) AS late_rows,
    rejected_rows / row_count AS reject_share,
    10 * rejected_rows > row_count AS alarm
FROM cleaned_reviews raw
LEFT JOIN valid_reviews USING (source_row)
GROUP BY load_month
