-- uses: keyed_crawl
SELECT *
FROM keyed_crawl
WHERE product_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY source_row) = 1
