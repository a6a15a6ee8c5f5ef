-- uses: reviewed_product_keys
SELECT parent_asin, review_count FROM reviewed_product_keys WHERE NOT has_metadata
