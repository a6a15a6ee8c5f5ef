-- uses: product_risk_dashboard
SELECT parent_asin, product_title, main_category, test_review_count, predicted_low_rating_count,
    predicted_low_rating_pct, average_low_rating_probability,
    (row_number() OVER (
        ORDER BY average_low_rating_probability DESC NULLS LAST, test_review_count DESC, parent_asin
    ))::INT AS risk_rank
FROM product_risk_dashboard
QUALIFY risk_rank <= 25
