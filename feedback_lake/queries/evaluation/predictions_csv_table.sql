SELECT nullif(review_id, '') AS review_id,
    nullif(user_id, '') AS user_id,
    nullif(parent_asin, '') AS parent_asin,
    CASE WHEN isfinite(rating) THEN rating END AS rating,
    actual_low_rating,
    predicted_low_rating,
    CASE WHEN isfinite(probability_low_rating) THEN round(probability_low_rating, 8) END
        AS probability_low_rating
FROM past_predictions
