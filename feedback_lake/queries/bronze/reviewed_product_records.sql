-- uses: first_product_records, reviewed_product_keys
SELECT * FROM first_product_records
WHERE product_key IN (SELECT parent_asin FROM reviewed_product_keys)
