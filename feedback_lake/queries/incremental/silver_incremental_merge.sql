-- uses: valid_reviews
SELECT review_id, rating, asin, parent_asin, user_id, review_year, helpful_vote, verified_purchase,
    min(ingested_at) OVER (PARTITION BY review_id) AS first_ingested_at,
    ingested_at AS last_ingested_at
FROM valid_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC, source_row DESC) = 1
