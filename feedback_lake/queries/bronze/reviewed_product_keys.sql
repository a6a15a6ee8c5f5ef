-- uses: review_records, keyed_crawl
WITH asked AS (
    SELECT regexp_replace(record ->> 'parent_asin', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        AS wanted
    FROM review_records
    WHERE is_data AND json_type(record, '$.parent_asin') = 'VARCHAR'
)
SELECT wanted AS parent_asin,
    count(*) AS review_count,
    EXISTS (SELECT 1 FROM keyed_crawl WHERE product_key = wanted) AS has_metadata
FROM asked
WHERE wanted <> ''
GROUP BY wanted
