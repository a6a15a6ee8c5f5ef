-- Crawled rows with their trimmed key and a rating that is finite or null.
SELECT * REPLACE (CASE WHEN isfinite(average_rating) THEN average_rating END AS average_rating),
    nullif(regexp_replace(parent_asin, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
        AS product_key
FROM raw_products
