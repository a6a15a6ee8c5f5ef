-- uses: landed_facts, later_products, silver_fact_review, silver_dim_product
WITH brought_facts AS (
    SELECT 1 AS run, parent_asin, rating, review_year FROM landed_facts
    UNION ALL
    SELECT 2, parent_asin, rating, review_year FROM silver_fact_review
    UNION ALL
    SELECT 3, parent_asin, rating, review_year
    FROM silver_fact_review SEMI JOIN silver_dim_product USING (parent_asin)
), brought_products AS (
    SELECT 1 AS run, parent_asin, price_status FROM later_products
    UNION ALL
    SELECT unnest([2, 3]), parent_asin, price_status FROM silver_dim_product
), runs AS (
    SELECT *,
        run NOT IN (SELECT run FROM brought_facts ANTI JOIN brought_products USING (run, parent_asin))
            AS published
    FROM (VALUES (1, 'Accessories'), (2, 'Electronics'), (3, 'Electronics')) planned(run, category)
), applied AS (
    SELECT later.run AS run_no, earlier.run, earlier.category
    FROM runs later
    JOIN runs earlier ON earlier.run <= later.run AND earlier.published
), products AS (
    SELECT run_no, parent_asin, arg_max(price_status, run) AS price_status
    FROM applied
    JOIN brought_products USING (run)
    GROUP BY ALL
), facts AS (
    FROM (SELECT run_no, category, max(run) AS run FROM applied GROUP BY ALL)
    JOIN brought_facts USING (run)
    LEFT JOIN products USING (run_no, parent_asin)
), cells AS (
    FROM (SELECT run AS run_no, published FROM runs), (SELECT DISTINCT category FROM runs)
)
SELECT run_no, category, published,
    count(rating) AS review_rows,
    count(*) FILTER (rating <= 2) AS low_rating_rows,
    count(*) FILTER (price_status = 'valid') AS priced_review_rows,
    count(rating) - count(price_status) AS unmatched_review_rows,
    count(DISTINCT review_year) AS partition_count,
    (SELECT count(*) FROM products WHERE products.run_no = cells.run_no) AS dim_product_rows
FROM cells
LEFT JOIN facts USING (run_no, category)
GROUP BY run_no, category, published
