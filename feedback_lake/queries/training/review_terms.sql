-- uses: silver_fact_review
-- DuckDB has no compatibility decomposition. This statement spells out the forms that are usual in
-- reviews: full-width letters, the fi ligature, the trade mark sign and one half.
WITH folded AS (
    SELECT review_id,
        translate(
            strip_accents(lower(review_text)),
            array_to_string([chr((65345 + i)::INT) FOR i IN range(26)], ''),
            'abcdefghijklmnopqrstuvwxyz'
        ).replace('ﬁ', 'fi').replace('™', 'TM').replace('½', '1/2') AS text
    FROM silver_fact_review
), words AS (
    SELECT review_id, unnest(found) AS word, unnest(found[2:]) AS following
    FROM (SELECT review_id, regexp_extract_all(text, '[\pL\pN_]{2,}') AS found FROM folded)
), occurrences AS (
    SELECT review_id, word AS term, 1 AS word_count FROM words
    UNION ALL
    SELECT review_id, word || ' ' || following, 2 FROM words WHERE following IS NOT NULL
)
SELECT review_id, term, word_count, count(*) AS term_count FROM occurrences GROUP BY ALL
