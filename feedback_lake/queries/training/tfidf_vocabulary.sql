-- uses: review_terms, gold_model_training
WITH train AS (
    SELECT review_id FROM gold_model_training WHERE split_name = 'train'
), kept AS (
    SELECT term, count(*) AS document_count, sum(term_count)::BIGINT AS corpus_count
    FROM review_terms
    JOIN train USING (review_id)
    GROUP BY term
    HAVING document_count >= 2
    ORDER BY corpus_count DESC, term
    LIMIT 50000
)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index,
    document_count, corpus_count,
    ln((1 + (SELECT count(*) FROM train)) / (1 + document_count)) + 1 AS idf
FROM kept
