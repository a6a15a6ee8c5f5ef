WITH scores AS (
    SELECT strftime(make_timestamp(epoch_us(scored_at)), '%Y-%m') AS score_month,
        probability_low_rating AS p,
        unnest(range(10)) AS bin_no
    FROM past_predictions
    WHERE probability_low_rating BETWEEN 0 AND 1 AND NOT isnan(probability_low_rating)
), bins AS (
    SELECT score_month, count(*) AS n, avg(p) AS mean,
        (count(*) FILTER (least(9, floor(10 * p)) = bin_no) + 1) / (n + 10) AS share,
        first(share) OVER (PARTITION BY bin_no ORDER BY score_month) AS baseline
    FROM scores
    GROUP BY score_month, bin_no
)
SELECT score_month, any_value(n) AS row_count, any_value(mean) AS average_probability,
    sum((share - baseline) * ln(share / baseline)) AS stability_index,
    stability_index > 0.2 AS alarm
FROM bins
GROUP BY score_month
