-- uses: read_review_jsonl
-- The product, stars and year of each distinct valid review among the landed lines.
WITH copies AS (
    SELECT line_no, rating, timestamp_ms,
        regexp_replace(user_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS reviewer,
        regexp_replace(parent_asin, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS product,
        trim(concat(
            trim(regexp_replace(title, '[\s\v\x85\pZ]+', ' ', 'g'), ' '), '. ',
            trim(regexp_replace(text, '[\s\v\x85\pZ]+', ' ', 'g'), ' ')
        ), '. ') AS review_text
    FROM read_review_jsonl
    WHERE rating IN (1, 2, 3, 4, 5) AND reviewer <> '' AND product <> '' AND review_text <> ''
        AND timestamp_ms BETWEEN -9223372036854 AND 9223372036854
)
SELECT product AS parent_asin, arg_min(rating, line_no) AS rating,
    year(epoch_ms(timestamp_ms)) AS review_year
FROM copies
GROUP BY reviewer, product, timestamp_ms, review_text
