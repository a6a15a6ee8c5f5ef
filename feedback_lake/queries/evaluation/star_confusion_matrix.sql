SELECT rating,
    count(*) FILTER (predicted_rating = 1) AS predicted_1,
    count(*) FILTER (predicted_rating = 2) AS predicted_2,
    count(*) FILTER (predicted_rating = 3) AS predicted_3,
    count(*) FILTER (predicted_rating = 4) AS predicted_4,
    count(*) FILTER (predicted_rating = 5) AS predicted_5
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS rating)
LEFT JOIN past_star_predictions USING (rating)
GROUP BY rating
