-- uses: review_terms
SELECT review_year,
    count(DISTINCT review_id) AS review_count,
    coalesce(sum(term_count), 0)::BIGINT AS term_occurrences,
    coalesce(sum(term_count) FILTER (idf IS NULL), 0)::BIGINT AS unknown_occurrences,
    count(DISTINCT term) FILTER (idf IS NULL) AS distinct_unknown_terms,
    review_count - count(DISTINCT review_id) FILTER (idf IS NOT NULL) AS uncovered_reviews,
    unknown_occurrences / nullif(term_occurrences, 0) AS unknown_share
FROM silver_fact_review
LEFT JOIN review_terms USING (review_id)
LEFT JOIN past_model_terms USING (term)
GROUP BY review_year
