-- uses: review_terms
WITH low AS (
    SELECT review_id, parent_asin,
        count(*) OVER (PARTITION BY parent_asin) AS product_size,
        count(*) OVER () AS corpus_size
    FROM silver_fact_review
    WHERE rating <= 2
)
SELECT parent_asin, term, product_size, corpus_size,
    count(*) AS product_reviews,
    (sum(count(*)) OVER (PARTITION BY term))::BIGINT AS all_reviews
FROM low
JOIN review_terms USING (review_id)
GROUP BY parent_asin, term, product_size, corpus_size
