-- uses: first_product_records
WITH prices AS (
    SELECT *,
        regexp_replace(price, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS written,
        CASE WHEN regexp_full_match(written, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(written AS DOUBLE) END AS amount
    FROM first_product_records
)
SELECT product_key AS parent_asin,
    regexp_replace(title, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS product_title,
    regexp_replace(main_category, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS main_category,
    CASE WHEN isfinite(amount) AND amount >= 0 THEN amount END AS price,
    CASE
        WHEN written IS NULL OR lower(written) IN ('', 'none', 'null', 'nan') THEN 'missing'
        WHEN isfinite(amount) AND amount >= 0 THEN 'valid'
        ELSE 'invalid'
    END AS price_status,
    average_rating,
    rating_number,
    regexp_replace(store, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS store
FROM prices
