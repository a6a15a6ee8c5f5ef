-- uses: review_terms
WITH weights AS (
    SELECT review_id, (1 + ln(term_count)) * idf AS weight, coefficient
    FROM review_terms
    JOIN past_model_terms USING (term)
    WHERE isfinite(idf) AND isfinite(coefficient)
), scores AS (
    SELECT review_id, parent_asin,
        count(weight)::INT AS known_terms,
        coalesce(sum(weight * coefficient) / nullif(sqrt(sum(weight * weight)), 0), 0) - 0.5 AS z
    FROM silver_fact_review
    LEFT JOIN weights USING (review_id)
    GROUP BY review_id, parent_asin
)
SELECT review_id, parent_asin, known_terms,
    round(1 / (1 + exp(-z)), 8) AS probability_low_rating,
    (1 / (1 + exp(-z)) >= 0.62)::INT AS predicted_low_rating
FROM scores
