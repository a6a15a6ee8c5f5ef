-- uses: first_product_records, product_totals
WITH RECURSIVE listed AS (
    SELECT product_key AS one,
        regexp_replace(unnest(bought_together), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS other
    FROM first_product_records
), links AS (
    SELECT unnest([one, other]) AS source, unnest([other, one]) AS target
    FROM listed
    WHERE other IN (SELECT product_key FROM first_product_records)
), reach AS (
    SELECT product_key AS parent_asin, product_key AS relative FROM first_product_records
    UNION
    SELECT parent_asin, target FROM reach JOIN links ON source = relative
), members AS (
    SELECT parent_asin, min(relative) AS family_id FROM reach GROUP BY parent_asin
)
SELECT parent_asin, family_id,
    count(*) OVER family AS family_size,
    coalesce(sum(n) OVER family, 0)::BIGINT AS family_review_count,
    coalesce(sum(low) OVER family, 0)::BIGINT AS family_low_count
FROM members
LEFT JOIN product_totals USING (parent_asin)
WINDOW family AS (PARTITION BY family_id)
