-- uses: cleaned_reviews
SELECT source_row, invalid_rating, empty_text, missing_parent_asin, missing_user_id,
    invalid_timestamp
FROM cleaned_reviews
WHERE NOT is_valid
