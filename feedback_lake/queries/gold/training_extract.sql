-- uses: gold_model_training
SELECT * EXCLUDE (split_name) FROM gold_model_training
