-- uses: valid_reviews
SELECT review_id, kept.parent_asin, kept.source_row AS kept_source_row,
    count(*) AS removed_rows,
    count(*) FILTER (
        (kept.rating, kept.asin, kept.helpful_vote, kept.verified_purchase)
        IS DISTINCT FROM (other.rating, other.asin, other.helpful_vote, other.verified_purchase)
    ) AS conflicting_rows
FROM valid_reviews kept
JOIN valid_reviews other USING (review_id)
WHERE kept.copy_no = 1 AND other.copy_no > 1
GROUP BY ALL
