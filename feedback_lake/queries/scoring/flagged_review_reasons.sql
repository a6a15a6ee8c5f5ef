-- uses: batch_score_reviews
WITH parts AS (
    SELECT review_id, parent_asin, probability_low_rating, term, term_count,
        (1 + ln(term_count)) * idf * coefficient
            / sqrt(sum(((1 + ln(term_count)) * idf) ** 2) OVER (PARTITION BY review_id))
            AS contribution
    FROM batch_score_reviews
    JOIN review_terms USING (review_id)
    JOIN past_model_terms USING (term)
    WHERE predicted_low_rating = 1 AND isfinite(idf) AND isfinite(coefficient)
)
SELECT review_id,
    (row_number() OVER (
        PARTITION BY review_id ORDER BY contribution <= 0, round(contribution, 8) DESC, term
    ))::INT AS reason_rank,
    parent_asin, probability_low_rating, term, term_count, contribution,
    sum(greatest(contribution, 0)) OVER (PARTITION BY review_id) AS positive_total,
    sum(least(contribution, 0)) OVER (PARTITION BY review_id) AS negative_total
FROM parts
QUALIFY reason_rank <= 5 AND contribution > 0
