-- uses: reviewed_product_keys, product_key_conflicts
SELECT
    (SELECT count(*) FROM review_records WHERE is_data) AS review_rows,
    (SELECT count(*) - count(record) FROM review_records WHERE is_data) AS malformed_review_rows,
    (SELECT count(record) FROM review_records WHERE is_data)
        - coalesce(sum(review_count), 0)::BIGINT AS missing_parent_asin_rows,
    coalesce(sum(review_count), 0)::BIGINT AS reviews_with_parent_asin,
    count(*) AS unique_review_parent_asins,
    count(*) FILTER (has_metadata) AS matched_parent_asins,
    count(*) FILTER (NOT has_metadata) AS unmatched_parent_asins_count,
    coalesce(sum(review_count) FILTER (has_metadata), 0)::BIGINT AS reviews_matched_to_metadata,
    (SELECT count(*) FROM raw_products) AS source_rows_scanned,
    matched_parent_asins + coalesce(sum(duplicate_rows), 0)::BIGINT AS matching_metadata_rows,
    coalesce(sum(duplicate_rows), 0)::BIGINT AS duplicate_metadata_rows,
    coalesce(sum(conflicting_rows), 0)::BIGINT AS conflicting_metadata_rows,
    matched_parent_asins / greatest(count(*), 1) AS parent_asin_coverage,
    reviews_matched_to_metadata / greatest(reviews_with_parent_asin, 1)
        AS review_level_join_coverage
FROM reviewed_product_keys
LEFT JOIN product_key_conflicts USING (parent_asin)
