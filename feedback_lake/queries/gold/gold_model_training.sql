-- uses: silver_fact_review, reviewer_splits
SELECT review_id, user_id, parent_asin, review_text, rating, (rating <= 2)::INT AS low_rating,
    user_split_bucket, review_year, split_name
FROM silver_fact_review
JOIN reviewer_splits USING (user_id)
