"""Evaluation metrics for the low-rating and five-class models, computed from their predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    format_string,
    lit,
    rint,
    row_number,
    sequence,
    try_divide,
    when,
)

from feedback_lake.functions.labels import RATINGS
from feedback_lake.functions.numbers import (
    or_zero,
    rounded_mean,
    rounded_ratio,
    total,
    sum_if,
    widen_integer,
)
from feedback_lake.operators.frames import alias_columns, build_spine, union_by_name
from feedback_lake.operators.running_totals import running_totals

# Confusion matrix cell name -> (actual label, predicted label).
CONFUSION_CELLS = {
    "true_negative": (0, 0),
    "false_positive": (0, 1),
    "false_negative": (1, 0),
    "true_positive": (1, 1),
}

# Metric name -> (numerator, denominator) as SQL expressions over the confusion matrix cells.
_METRIC_FRACTIONS = {
    "accuracy": ("true_positive + true_negative", " + ".join(CONFUSION_CELLS)),
    "precision": ("true_positive", "true_positive + false_positive"),
    "recall": ("true_positive", "true_positive + false_negative"),
    "f1": ("2 * true_positive", "2 * true_positive + false_positive + false_negative"),
    "false_positive_rate": ("false_positive", "false_positive + true_negative"),
    "baseline_accuracy": (
        "greatest(true_positive + false_negative, true_negative + false_positive)",
        " + ".join(CONFUSION_CELLS),
    ),
}

# Candidate decision thresholds, as percentages.
LOWEST_THRESHOLD = 5
NEUTRAL_THRESHOLD = 50
HIGHEST_THRESHOLD = 95

METRIC_DIGITS = 6

PREDICTED_STARS = tuple(f"predicted_{stars}" for stars in RATINGS)


def metric_columns(*names: str, digits: int | None = None) -> list[Column]:
    """Build the named metrics from confusion counts, optionally rounded and 0 when undefined."""

    def build_metric(name: str) -> Column:
        fraction = map(expr, _METRIC_FRACTIONS[name])
        return (
            try_divide(*fraction)
            if digits is None
            else rounded_ratio(*fraction, digits)
        )

    return [or_zero(build_metric(name)).alias(name) for name in names]


def confusion_counts() -> list[Column]:
    """Return aggregates that count each confusion matrix cell from the stored labels."""
    return [
        count_if(
            expr(f"actual_low_rating = {actual} AND predicted_low_rating = {predicted}")
        ).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_sums() -> list[Column]:
    """Return aggregates that roll up confusion counts into `row_count` and per-cell totals."""
    row_count = F.sum(expr(" + ".join(CONFUSION_CELLS))).alias("row_count")
    return [row_count, *[F.sum(name).alias(name) for name in CONFUSION_CELLS]]


def filter_valid_labels(predictions: DataFrame) -> DataFrame:
    """Keep predictions whose actual and predicted labels are each 0 or 1."""
    return predictions.filter(
        "actual_low_rating IN (0, 1) AND predicted_low_rating IN (0, 1)"
    )


def filter_valid_probabilities(scores: DataFrame) -> DataFrame:
    """Keep rows whose probability is in [0, 1], which excludes null and NaN."""
    return scores.filter("probability_low_rating BETWEEN 0 AND 1")


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a valid probability and an actual label of 0 or 1."""
    return filter_valid_probabilities(scores).filter("actual_low_rating IN (0, 1)")


def class_counts() -> list[Column]:
    """Return aggregates that count the `positives` and `negatives` in labelled scores."""
    label = col("actual_low_rating")
    return alias_columns(positives=count_if(label == 1), negatives=count_if(label == 0))


def prediction_reconciliation(predictions: DataFrame) -> DataFrame:
    """Recompute the confusion matrix as one row and reconcile it with the prediction count."""
    counts = predictions.agg(
        count("*").alias("prediction_rows"),
        *confusion_counts(),
        rounded_mean("probability_low_rating", METRIC_DIGITS).alias("mean"),
    )
    total_expr = " + ".join(CONFUSION_CELLS)
    return counts.selectExpr(
        "prediction_rows",
        *CONFUSION_CELLS,
        f"{total_expr} AS confusion_total",
        "mean AS average_low_rating_probability",
        f"{total_expr} = prediction_rows AS reconciled",
    )


def labelled_matrix(counts: DataFrame) -> DataFrame:
    """Reshape one row of confusion counts into a 2x2 matrix with labelled rows."""
    return counts.selectExpr(
        "stack(2, 'actual_0', true_negative, false_positive,"
        " 'actual_1', false_negative, true_positive) AS (actual, predicted_0, predicted_1)"
    )


def threshold_sweep(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute error counts and F1 per threshold; `selected` marks each group's best F1.

    Ties go to the threshold nearest 0.5, then to the lower one. Scores are pre-aggregated into
    101 bins, so the cost of the sweep itself is independent of the row count.
    """
    probability = col("probability_low_rating")
    # 0.57 * 100 is just under 57 in floating point, so compare with the threshold to pick the bin.
    nearest = rint(probability * 100)
    bin_index = (
        when(probability >= nearest / 100, nearest).otherwise(nearest - 1).cast("int")
    )
    bins = (
        filter_labelled_scores(scores)
        .groupBy(*group_cols, bin_index.alias("level"))
        .agg(*class_counts())
    )

    thresholds = explode(sequence(lit(LOWEST_THRESHOLD), lit(HIGHEST_THRESHOLD)))
    predicted_positive = expr("level >= threshold_pct")
    sweep = (
        bins.withColumn("threshold_pct", thresholds)
        .groupBy(*group_cols, "threshold_pct")
        .agg(
            *alias_columns(
                true_positive=sum_if(predicted_positive, "positives"),
                false_positive=sum_if(predicted_positive, "negatives"),
                false_negative=sum_if(~predicted_positive, "positives"),
            )
        )
        .select("*", *metric_columns("f1"))
    )
    distance = F.abs(col("threshold_pct") - NEUTRAL_THRESHOLD)
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("f1"), distance, "threshold_pct"
    )
    return sweep.withColumn("selected", row_number().over(rank_window) == 1)


def _cumulative_class_counts(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute class counts and their running totals per distinct probability, highest first."""
    threshold = col("probability_low_rating").alias("threshold")
    counts = (
        filter_labelled_scores(scores)
        .groupBy(*group_cols, threshold)
        .agg(*class_counts())
    )
    sum_cols = {
        "point_no": lit(1),
        "true_positive": "positives",
        "false_positive": "negatives",
    }
    return running_totals(counts, [desc("threshold")], sum_cols, group_cols)


def roc_curve(scores: DataFrame) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct probability."""
    return _cumulative_class_counts(scores, ()).select(
        "point_no",
        "threshold",
        "true_positive",
        "false_positive",
        try_divide("true_positive", "true_positive_total").alias("recall"),
        try_divide("false_positive", "false_positive_total").alias(
            "false_positive_rate"
        ),
        *metric_columns("precision"),
    )


def binary_metrics(
    scores: DataFrame, threshold: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's confusion matrix and metrics at `threshold`, plus exact ROC AUC.

    AUC is the share of positive-negative pairs where the positive scores higher; ties count half.
    """
    predicted_positive = col("threshold") >= threshold
    auc_numerator = widen_integer("negatives") * widen_integer(
        expr("2 * true_positive - positives")
    )
    auc_denominator = widen_integer(2 * F.sum("positives")) * widen_integer(
        F.sum("negatives")
    )
    summary = _cumulative_class_counts(scores, group_cols).groupBy(*group_cols)
    summary = summary.agg(
        *alias_columns(
            row_count=total("positives") + total("negatives"),
            actual_positive_rows=total("positives"),
            roc_auc=rounded_ratio(
                F.sum(auc_numerator), auc_denominator, METRIC_DIGITS, precision=26
            ),
            true_negative=sum_if(~predicted_positive, "negatives"),
            false_positive=sum_if(predicted_positive, "negatives"),
            false_negative=sum_if(~predicted_positive, "positives"),
            true_positive=sum_if(predicted_positive, "positives"),
        )
    )
    return summary.select(
        *group_cols,
        "row_count",
        "actual_positive_rows",
        expr("true_positive + false_positive AS predicted_positive_rows"),
        *metric_columns("accuracy", "precision", "recall", "f1", digits=METRIC_DIGITS),
        "roc_auc",
        *metric_columns("baseline_accuracy", digits=METRIC_DIGITS),
        *CONFUSION_CELLS,
    )


def error_slices(predictions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the confusion matrix and error rates by product category and by price status."""
    per_product = (
        filter_valid_labels(predictions).groupBy("parent_asin").agg(*confusion_counts())
    )
    slices = create_map(
        lit("main_category"), "main_category", lit("price_status"), "price_status"
    )
    return (
        per_product.join(products, "parent_asin")
        .select(explode(slices).alias("slice_by", "slice_value"), *CONFUSION_CELLS)
        .groupBy("slice_by", "slice_value")
        .agg(*confusion_sums())
        .select("*", *metric_columns("precision", "recall", "false_positive_rate"))
    )


def star_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Build the 5x5 confusion matrix, with actual ratings as rows and predictions as columns."""
    rated = predictions.filter(col("rating").isin(*RATINGS)).select(
        "rating", "predicted_rating"
    )
    predicted = col("predicted_rating")
    return (
        union_by_name(rated, build_spine(predictions.sparkSession, rating=RATINGS))
        .groupBy("rating")
        .agg(
            *[
                count_if(predicted == r).alias(name)
                for r, name in zip(RATINGS, PREDICTED_STARS)
            ]
        )
    )


def labelled_star_matrix(matrix: DataFrame) -> DataFrame:
    """Label the rows of the 5x5 confusion matrix `actual_1` to `actual_5`."""
    return matrix.select(
        format_string("actual_%d", "rating").alias("actual"), *PREDICTED_STARS
    )


def star_class_report(matrix: DataFrame) -> DataFrame:
    """Add per-class precision, recall and F1, plus overall accuracy, macro F1 and weighted F1."""
    all_rows = Window.partitionBy()
    class_index = col("rating") - 1
    counts = {
        "support": expr(" + ".join(PREDICTED_STARS)),
        "predicted_rows": array(*[F.sum(n).over(all_rows) for n in PREDICTED_STARS])[
            class_index
        ],
        "hits": array(*PREDICTED_STARS)[class_index],
    }
    # Null for a rating that is neither actual nor predicted, which excludes it from macro F1.
    f1 = expr("try_divide(2 * hits, support + predicted_rows)")
    total_support = F.sum("support").over(all_rows)

    def round_metric(mean: Column) -> Column:
        # Round to 13 digits first so floating-point error does not affect exact halfway values.
        return F.round(F.round(mean, 13), 4)

    metrics = {
        "precision": try_divide("hits", "predicted_rows"),
        "recall": try_divide("hits", "support"),
        "f1": f1,
        "accuracy": rounded_ratio(F.sum("hits").over(all_rows), total_support, 4),
        "macro_f1": round_metric(avg(f1).over(all_rows)),
        "weighted_f1": round_metric(
            try_divide(F.sum(f1 * col("support")).over(all_rows), total_support)
        ),
    }
    metrics = {name: or_zero(metric) for name, metric in metrics.items()}
    return matrix.withColumns(counts).withColumns(metrics).drop("hits")
