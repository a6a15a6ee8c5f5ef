"""Model approval: decide whether a training run may replace its predecessor."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, count_if, expr, lag, try_divide

from feedback_lake.functions.labels import SERVING_THRESHOLD
from feedback_lake.functions.numbers import or_zero
from feedback_lake.operators.frames import alias_columns
from feedback_lake.plans.metrics import filter_labelled_scores


def model_approval(
    scores: DataFrame, threshold: float = SERVING_THRESHOLD
) -> DataFrame:
    """Compare each run with its predecessor on the reviews that both scored.

    A run is approved if its F1 is higher and its recall is not lower. After deduplication each
    review has one row per run, so `lag` pairs the runs without a self-join.
    """
    labelled_scores = filter_labelled_scores(scores)
    predictions = labelled_scores.select(
        "review_id",
        "job_name",
        *alias_columns(
            low=col("actual_low_rating") == 1,
            flagged=col("probability_low_rating") >= threshold,
        ),
    ).distinct()
    review_window = Window.partitionBy("review_id", "low").orderBy("job_name")
    paired = predictions.withColumns(
        {
            f"previous_{name}": lag(name).over(review_window)
            for name in ("job_name", "flagged")
        }
    )

    actual = col("low")
    current_pred = col("flagged")
    previous_pred = col("previous_flagged")

    def f1_score(predicted: Column) -> Column:
        true_positives = count_if(predicted & actual)
        return or_zero(
            try_divide(2 * true_positives, count_if(predicted) + count_if(actual))
        )

    def recall_score(predicted: Column) -> Column:
        return or_zero(try_divide(count_if(predicted & actual), count_if(actual)))

    comparisons = paired.groupBy("job_name", "previous_job_name").agg(
        *alias_columns(
            shared_reviews=count("*"),
            fixed_reviews=count_if(
                (current_pred == actual) & (previous_pred != actual)
            ),
            broken_reviews=count_if(
                (current_pred != actual) & (previous_pred == actual)
            ),
            f1=f1_score(current_pred),
            previous_f1=f1_score(previous_pred),
            recall=recall_score(current_pred),
            previous_recall=recall_score(previous_pred),
        )
    )
    runs = labelled_scores.select("job_name").distinct()
    run_pairs = runs.withColumn(
        "previous_job_name", lag("job_name").over(Window.orderBy("job_name"))
    ).dropna()
    return (
        run_pairs.join(comparisons, ["job_name", "previous_job_name"], "left")
        .fillna(0)
        .withColumn("approved", expr("f1 > previous_f1 AND recall >= previous_recall"))
    )
