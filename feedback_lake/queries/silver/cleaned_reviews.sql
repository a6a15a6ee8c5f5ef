-- Every raw review, cleaned and identified, with the rules that it breaks.
WITH cleaned AS (
    SELECT source_row, rating, timestamp_ms, verified_purchase,
        make_timestamp(epoch_us(ingested_at)) AS ingested_at,
        coalesce(helpful_vote, 0) AS helpful_vote,
        trim(regexp_replace(coalesce(title, ''), '[\s\v\x85\pZ]+', ' ', 'g'), ' ') AS title_clean,
        trim(regexp_replace(coalesce(text, ''), '[\s\v\x85\pZ]+', ' ', 'g'), ' ') AS text_clean,
        trim(title_clean || '. ' || text_clean, '. ') AS review_text,
        regexp_replace(asin, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS asin,
        regexp_replace(parent_asin, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS parent_asin,
        regexp_replace(user_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS user_id
    FROM raw_reviews
)
SELECT *,
    sha256(concat_ws('|', user_id, parent_asin, timestamp_ms, review_text))[:24] AS review_id,
    coalesce(rating NOT IN (1, 2, 3, 4, 5), true) AS invalid_rating,
    review_text = '' AS empty_text,
    coalesce(parent_asin, '') = '' AS missing_parent_asin,
    coalesce(user_id, '') = '' AS missing_user_id,
    coalesce(timestamp_ms NOT BETWEEN -9223372036854 AND 9223372036854, true) AS invalid_timestamp,
    NOT (invalid_rating OR empty_text OR missing_parent_asin OR missing_user_id
        OR invalid_timestamp)
        AS is_valid
FROM cleaned
