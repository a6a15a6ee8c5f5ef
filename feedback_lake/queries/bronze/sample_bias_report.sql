-- uses: read_review_jsonl, head_sample_job, segment_sample_job
WITH members AS (
    SELECT 'all' AS sample_name, line_no FROM read_review_jsonl
    UNION ALL SELECT 'head', line_no FROM head_sample_job
    UNION ALL SELECT 'segment', line_no FROM segment_sample_job
), labels AS (
    SELECT sample_name, unnest([1, 2, 3, 4, 5]) AS stars
    FROM (SELECT unnest(['all', 'head', 'segment']) AS sample_name)
), cells AS (
    SELECT labels.sample_name, stars,
        count(line_no) AS review_count,
        count(DISTINCT user_id) AS reviewer_count,
        avg(length(text)) AS average_text_length,
        review_count / greatest(sum(review_count) OVER (PARTITION BY labels.sample_name), 1)
            AS share
    FROM labels
    LEFT JOIN (members JOIN read_review_jsonl USING (line_no))
        ON members.sample_name = labels.sample_name AND rating = stars
    GROUP BY labels.sample_name, stars
)
SELECT sample_name, stars AS rating, review_count, reviewer_count, share,
    max(share) FILTER (sample_name = 'all') OVER (PARTITION BY stars) AS source_share,
    average_text_length
FROM cells
