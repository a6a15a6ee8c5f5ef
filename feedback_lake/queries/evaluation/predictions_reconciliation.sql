SELECT count(*) AS prediction_rows,
    count(*) FILTER ([actual_low_rating, predicted_low_rating] = [0, 0]) AS true_negative,
    count(*) FILTER ([actual_low_rating, predicted_low_rating] = [0, 1]) AS false_positive,
    count(*) FILTER ([actual_low_rating, predicted_low_rating] = [1, 0]) AS false_negative,
    count(*) FILTER ([actual_low_rating, predicted_low_rating] = [1, 1]) AS true_positive,
    true_negative + false_positive + false_negative + true_positive AS confusion_total,
    round(favg(probability_low_rating) FILTER (isfinite(probability_low_rating)), 6)
        AS average_low_rating_probability,
    confusion_total = prediction_rows AS reconciled
FROM past_predictions
