-- uses: reviewed_product_keys
SELECT shard_name, count(*) AS source_rows, count(review_count) AS matching_rows
FROM keyed_crawl
LEFT JOIN reviewed_product_keys wanted ON wanted.parent_asin = product_key
GROUP BY shard_name
