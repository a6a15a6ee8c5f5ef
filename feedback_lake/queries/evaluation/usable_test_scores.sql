SELECT actual_low_rating AS y, probability_low_rating AS p
FROM past_predictions
WHERE actual_low_rating IN (0, 1) AND probability_low_rating BETWEEN 0 AND 1
    AND NOT isnan(probability_low_rating)
