-- uses: canonical_product_lines, reviewed_product_keys
SELECT * FROM canonical_product_lines SEMI JOIN reviewed_product_keys USING (parent_asin)
