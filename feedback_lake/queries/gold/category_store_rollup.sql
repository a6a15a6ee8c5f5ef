-- uses: silver_fact_review, silver_dim_product
SELECT CASE grouping(main_category, store) WHEN 0 THEN 'store' WHEN 1 THEN 'category' ELSE 'total'
    END AS grain,
    main_category, store,
    count(*) AS review_count,
    count(DISTINCT parent_asin) AS product_count,
    count(DISTINCT user_id) AS reviewer_count,
    count(*) FILTER (rating <= 2) AS low_rating_count,
    avg(rating) AS average_rating
FROM silver_fact_review
JOIN silver_dim_product USING (parent_asin)
GROUP BY ROLLUP (main_category, store)
HAVING count(*) > 0
