-- uses: tfidf_vocabulary
WITH raw AS (
    SELECT *, (1 + ln(term_count)) * idf AS value
    FROM review_terms
    JOIN tfidf_vocabulary USING (term)
)
SELECT review_id, split_name, term, term_index,
    value / sqrt(sum(value * value) OVER (PARTITION BY review_id)) AS weight
FROM raw
JOIN gold_model_training USING (review_id)
