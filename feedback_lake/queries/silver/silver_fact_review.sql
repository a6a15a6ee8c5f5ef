-- uses: valid_reviews
SELECT review_id, rating, title_clean, text_clean, review_text, asin, parent_asin, user_id,
    review_ts, review_month, helpful_vote, verified_purchase,
    length(review_text)::INT AS text_length, 'Electronics' AS category, review_year
FROM valid_reviews
WHERE copy_no = 1
