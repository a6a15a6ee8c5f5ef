-- uses: segment_sample_job, canonical_product_lines
WITH asked AS (
    SELECT regexp_replace(line ->> 'parent_asin', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        AS parent_asin
    FROM segment_sample_job
    WHERE json_type(line, '$.parent_asin') = 'VARCHAR' AND parent_asin <> ''
), unmatched AS (
    FROM asked ANTI JOIN canonical_product_lines USING (parent_asin)
)
SELECT 'reviews' AS dataset_name,
    count(*) AS saved_rows,
    coalesce(sum(strlen(line) + 1), 0)::BIGINT AS saved_bytes,
    sha256(coalesce(string_agg(line || chr(10), '' ORDER BY line_no), '')) AS sha256,
    (SELECT count(*) FROM caught_records) - count(*) AS duplicate_rows,
    (SELECT coalesce(max(byte_end), 0) FROM positioned_lines) AS source_bytes,
    (SELECT 32 * least(1048576, coalesce(max(byte_end), 0) // 64) FROM positioned_lines)
        AS requested_bytes,
    NULL AS unmatched_keys,
    NULL AS unmatched_review_rows
FROM segment_sample_job
UNION ALL
SELECT 'metadata',
    count(*),
    coalesce(sum(strlen(line) + 1), 0)::BIGINT,
    sha256(coalesce(string_agg(line || chr(10), '' ORDER BY parent_asin), '')),
    (SELECT count(*) FROM keyed_crawl WHERE product_key IN (FROM asked)) - count(*),
    NULL,
    NULL,
    (SELECT count(DISTINCT parent_asin) FROM unmatched),
    (SELECT count(*) FROM unmatched)
FROM canonical_product_lines SEMI JOIN asked USING (parent_asin)
