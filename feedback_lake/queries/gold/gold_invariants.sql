-- uses: gold_reconciliation
SELECT invariant,
    CASE WHEN invariant IN ('train_rows', 'validation_rows', 'test_rows') THEN '>' ELSE '=' END
        AS relation,
    CASE WHEN relation = '>' OR invariant IN (
        'missing_training_fields', 'invalid_low_rating_labels', 'users_in_multiple_splits'
    ) THEN 0 ELSE fact_rows END AS expected,
    actual,
    CASE relation WHEN '>' THEN actual > expected ELSE actual = expected END AS passed
FROM (
    UNPIVOT (SELECT * EXCLUDE (passed) FROM gold_reconciliation)
    ON COLUMNS(* EXCLUDE (fact_rows)) INTO NAME invariant VALUE actual
)
