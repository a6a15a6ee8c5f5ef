-- uses: reviewed_product_records, silver_dim_product
WITH records AS (
    SELECT to_json(kept) AS record, kept.main_category, price_status
    FROM reviewed_product_records kept
    JOIN silver_dim_product product ON product.parent_asin = product_key
), fields AS (
    SELECT unnest([
        'parent_asin', 'main_category', 'title', 'average_rating', 'rating_number', 'features',
        'description', 'price', 'images', 'videos', 'store', 'categories', 'details',
        'bought_together'
    ]) AS item
), outcomes AS (
    SELECT unnest(['valid', 'missing', 'invalid']) AS item
)
SELECT 'missing_field' AS section, item, (
    SELECT count(*) FROM records
    WHERE (record -> item)::VARCHAR IN ('null', '[]')
        OR regexp_full_match(record ->> item, '(?i)[\s\v\x85\pZ]*(none|null|nan)?[\s\v\x85\pZ]*')
) AS product_count
FROM fields
UNION ALL
SELECT 'price_status', item, (SELECT count(*) FROM records WHERE price_status = item) FROM outcomes
UNION ALL
SELECT 'main_category', main_category, count(*)
FROM records
WHERE NOT regexp_full_match(main_category, '(?i)[\s\v\x85\pZ]*(none|null|nan)?[\s\v\x85\pZ]*')
GROUP BY main_category
