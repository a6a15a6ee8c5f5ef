-- uses: read_product_jsonl
-- The later crawl, cleaned like the product dimension.
WITH crawled AS (
    SELECT line_no,
        regexp_replace(parent_asin, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS parent_asin,
        regexp_replace(title, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS product_title,
        regexp_replace(main_category, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS main_category,
        price, price_status, average_rating, rating_number,
        regexp_replace(store, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS store
    FROM read_product_jsonl
)
SELECT * EXCLUDE (line_no)
FROM crawled
WHERE parent_asin <> ''
QUALIFY row_number() OVER (PARTITION BY parent_asin ORDER BY line_no) = 1
