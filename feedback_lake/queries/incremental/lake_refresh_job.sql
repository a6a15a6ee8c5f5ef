-- uses: valid_reviews, silver_dim_product, dim_product_upsert
-- Every table is rebuilt for both states, with each row's changeable values as one text.
WITH facts AS (
    SELECT *
    FROM valid_reviews, (VALUES (false), (true)) states(refreshed)
    WHERE refreshed OR epoch_us(ingested_at) < epoch_us(TIMESTAMP '2023-07-01')
    QUALIFY row_number() OVER (
        PARTITION BY refreshed, review_id ORDER BY ingested_at DESC, source_row DESC
    ) = 1
), products AS (
    SELECT false AS refreshed, * FROM silver_dim_product
    UNION ALL
    SELECT true, * EXCLUDE (change_type, previous_price) FROM dim_product_upsert
), stored(table_name, refreshed, key, content, reviews, low) AS (
    SELECT 'fact_review', refreshed, review_id,
        json_array(rating, title_clean, text_clean, asin, helpful_vote, verified_purchase),
        1, (rating <= 2)::INT
    FROM facts
    UNION ALL
    SELECT 'model_training', refreshed, review_id, json_array(rating), 1, (rating <= 2)::INT
    FROM facts
    UNION ALL
    SELECT 'dim_product', refreshed, parent_asin,
        json_array(
            product_title, main_category, price, price_status, average_rating, rating_number, store
        ),
        NULL, NULL
    FROM products
    UNION ALL
    SELECT 'agg_rating_monthly', refreshed, review_month,
        json_array(
            list(rating ORDER BY rating), count(*) FILTER (verified_purchase),
            try_cast(sum(helpful_vote) AS BIGINT)
        ),
        count(*), count(*) FILTER (rating <= 2)
    FROM facts
    GROUP BY refreshed, review_month
    UNION ALL
    SELECT 'agg_product_monthly', refreshed, review_month || parent_asin,
        json_array(
            product_title, main_category, store, price, price_status, count(*), sum(rating),
            count(*) FILTER (rating <= 2), count(*) FILTER (verified_purchase),
            sum(helpful_vote)::VARCHAR
        ),
        count(*), count(*) FILTER (rating <= 2)
    FROM facts
    JOIN products USING (refreshed, parent_asin)
    GROUP BY refreshed, review_month, parent_asin, product_title, main_category, store, price,
        price_status
), compared AS (
    SELECT table_name, count(*) AS states, count(DISTINCT content) AS contents,
        max(reviews) FILTER (refreshed) AS reviews, max(low) FILTER (refreshed) AS low
    FROM stored
    GROUP BY table_name, key
)
SELECT table_name,
    count(*) FILTER (states = 1) AS inserted_rows,
    count(*) FILTER (contents = 2) AS updated_rows,
    count(*) FILTER (states = 2 AND contents = 1) AS unchanged_rows,
    if(table_name = 'dim_product', NULL, coalesce(sum(reviews), 0))::BIGINT AS review_total,
    if(table_name = 'dim_product', NULL, coalesce(sum(low), 0))::BIGINT AS low_rating_total
FROM unnest(
    ['fact_review', 'dim_product', 'agg_rating_monthly', 'agg_product_monthly', 'model_training']
) names(table_name)
LEFT JOIN compared USING (table_name)
GROUP BY table_name
