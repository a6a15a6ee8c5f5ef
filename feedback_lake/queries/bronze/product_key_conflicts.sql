-- uses: first_product_records
WITH repeats AS (
    SELECT product_key, kept.source_row AS kept_source_row,
        list_filter([
            CASE WHEN kept.average_rating IS DISTINCT FROM r.average_rating
                THEN 'average_rating' END,
            CASE WHEN kept.bought_together IS DISTINCT FROM r.bought_together
                THEN 'bought_together' END,
            CASE WHEN kept.categories IS DISTINCT FROM r.categories THEN 'categories' END,
            CASE WHEN kept.description IS DISTINCT FROM r.description THEN 'description' END,
            CASE WHEN kept.details IS DISTINCT FROM r.details THEN 'details' END,
            CASE WHEN kept.features IS DISTINCT FROM r.features THEN 'features' END,
            CASE WHEN kept.images IS DISTINCT FROM r.images THEN 'images' END,
            CASE WHEN kept.main_category IS DISTINCT FROM r.main_category THEN 'main_category' END,
            CASE WHEN kept.parent_asin IS DISTINCT FROM r.parent_asin THEN 'parent_asin' END,
            CASE WHEN kept.price IS DISTINCT FROM r.price THEN 'price' END,
            CASE WHEN kept.rating_number IS DISTINCT FROM r.rating_number THEN 'rating_number' END,
            CASE WHEN kept.store IS DISTINCT FROM r.store THEN 'store' END,
            CASE WHEN kept.title IS DISTINCT FROM r.title THEN 'title' END,
            CASE WHEN kept.videos IS DISTINCT FROM r.videos THEN 'videos' END
        ], lambda field: field IS NOT NULL) AS fields
    FROM first_product_records kept
    JOIN keyed_crawl r USING (product_key)
    WHERE r.source_row <> kept.source_row
)
SELECT product_key AS parent_asin, kept_source_row,
    count(*) AS duplicate_rows,
    count(*) FILTER (len(fields) > 0) AS conflicting_rows,
    list_sort(list_distinct(flatten(list(fields)))) AS differing_fields
FROM repeats
GROUP BY product_key, kept_source_row
