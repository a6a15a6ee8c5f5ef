-- uses: first_product_records
SELECT product_key AS parent_asin, source_row,
    json_normalize(to_json(struct_pack(
        parent_asin := kept.parent_asin, main_category, title, average_rating, rating_number,
        features, description, price, images, videos, store, categories, details, bought_together
    )))::VARCHAR AS line
FROM first_product_records kept
