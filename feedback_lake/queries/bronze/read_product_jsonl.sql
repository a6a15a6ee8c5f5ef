WITH records AS (
    SELECT line_no,
        CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS record
    FROM product_lines
    WHERE ends_with(file_name, '.jsonl')
), prices AS (
    SELECT *,
        regexp_replace(record ->> 'price', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS written,
        CASE WHEN regexp_full_match(written, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(written AS DOUBLE) END AS amount
    FROM records
)
SELECT line_no,
    record IS NULL AS malformed,
    record ->> 'parent_asin' AS parent_asin,
    record ->> 'title' AS title,
    record ->> 'main_category' AS main_category,
    record ->> 'store' AS store,
    CASE WHEN isfinite(amount) AND amount >= 0 THEN amount END AS price,
    CASE
        WHEN record IS NULL THEN NULL
        WHEN written IS NULL OR lower(written) IN ('', 'none', 'null', 'nan')
            OR (record -> 'price')::VARCHAR IN ('[]', '{}') THEN 'missing'
        WHEN isfinite(amount) AND amount >= 0 THEN 'valid'
        ELSE 'invalid'
    END AS price_status,
    CASE WHEN isfinite(TRY_CAST(record ->> 'average_rating' AS DOUBLE))
        THEN TRY_CAST(record ->> 'average_rating' AS DOUBLE) END AS average_rating,
    CASE WHEN regexp_full_match(record ->> 'rating_number', '[+-]?\d+')
        THEN TRY_CAST(record ->> 'rating_number' AS BIGINT) END AS rating_number,
    CASE WHEN json_type(record, '$.categories') = 'ARRAY'
        THEN record ->> '$.categories[*]' END AS categories,
    CASE WHEN json_type(record, '$.features') = 'ARRAY'
        THEN json_array_length(record, '$.features')::INT END AS feature_count,
    CASE WHEN json_type(record, '$.images') = 'ARRAY'
        THEN json_array_length(record, '$.images')::INT END AS image_count,
    CASE WHEN json_type(record, '$.details') = 'OBJECT'
        THEN len(json_keys(record, '$.details'))::INT END AS detail_count
FROM prices
