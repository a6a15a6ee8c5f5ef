-- uses: silver_fact_review
SELECT review_id, review_text, rating, review_year FROM silver_fact_review
