WITH classes AS (
    SELECT stars,
        count(*) FILTER (rating = stars) AS support,
        count(*) FILTER (predicted_rating = stars) AS predicted_rows,
        count(*) FILTER (rating = predicted_rating) AS hits,
        2 * hits / greatest(support + predicted_rows, 1) AS f1
    FROM (SELECT unnest([1, 2, 3, 4, 5]) AS stars)
    LEFT JOIN past_star_predictions ON stars IN (rating, predicted_rating)
        AND rating BETWEEN 1 AND 5 AND predicted_rating BETWEEN 1 AND 5
    GROUP BY stars
)
SELECT stars AS rating, support, predicted_rows,
    hits / greatest(predicted_rows, 1) AS "precision",
    hits / greatest(support, 1) AS recall,
    f1,
    sum(20000 * hits + support) OVER () // greatest(2 * sum(support) OVER (), 1) / 1e4 AS accuracy,
    round(coalesce(avg(f1) FILTER (support + predicted_rows > 0) OVER (), 0), 4) AS macro_f1,
    round(sum(f1 * support) OVER () / greatest(sum(support) OVER (), 1), 4) AS weighted_f1
FROM classes
