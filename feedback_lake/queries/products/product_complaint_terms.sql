-- uses: low_review_term_usage
SELECT parent_asin, term, product_reviews, all_reviews,
    round(product_reviews * ln(corpus_size / all_reviews), 6) AS score,
    (row_number() OVER (PARTITION BY parent_asin ORDER BY score DESC, term))::INT AS term_rank
FROM low_review_term_usage
WHERE product_size >= 5 AND product_reviews >= 2
QUALIFY term_rank <= 10
