"""Approximate aggregations with known error bounds, used to avoid large shuffles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    substring,
    try_divide,
    when,
)

from feedback_lake.functions.labels import is_low_rating
from feedback_lake.functions.numbers import sum_if
from feedback_lake.functions.times import utc_month
from feedback_lake.operators.frames import alias_columns
from feedback_lake.operators.joins import lookup_join
from feedback_lake.operators.scratch import materialize
from feedback_lake.operators.terms import frequent_term_lower_bounds
from feedback_lake.plans.metrics import class_counts, filter_labelled_scores
from feedback_lake.plans.reviews import clean

# 2**14 registers give a standard error below 1%.
_SKETCH_BITS = 14

# 255 bin edges put about 1/256 of the negative-class scores in each bin.
_EDGE_BITS = 8


def approx_distinct_counts(raw: DataFrame) -> DataFrame:
    """Estimate distinct reviewers and products per month, per year and overall with HyperLogLog.

    Duplicates do not affect distinct counts, so deduplication is skipped. Only one sketch per task
    and month is shuffled, and longer periods are unions of the monthly sketches.
    """
    keys = {"reviewer_estimate": "user_id", "product_estimate": "parent_asin"}
    monthly_sketches = (
        clean(raw)
        .groupBy(utc_month("review_ts").alias("month"))
        .agg(
            *[
                hll_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in keys.items()
            ]
        )
    )
    periods = explode(array("month", substring("month", 1, 4), lit("all")))
    return (
        monthly_sketches.withColumn("period_name", periods)
        .groupBy("period_name")
        .agg(*[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in keys])
    )


def text_length_quantiles(facts: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate review length percentiles per year and rating, with rank error up to 1/accuracy."""
    quantiles = percentile_approx("text_length", [0.5, 0.9, 0.99], accuracy)
    return facts.groupBy("review_year", "rating").agg(
        *alias_columns(
            review_count=count("*"),
            min_length=F.min("text_length"),
            p50_length=quantiles[0],
            p90_length=quantiles[1],
            p99_length=quantiles[2],
            max_length=F.max("text_length"),
        )
    )


def frequent_low_rating_terms(
    facts: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find all terms with a relative frequency of at least 1/inverse_support in low-rated reviews.

    Frequencies are underestimated by less than half that threshold, and terms below half the
    threshold are never returned.
    """
    resolution = 2 * inverse_support
    bounds = materialize(
        frequent_term_lower_bounds(facts.filter(is_low_rating()), 4 * resolution)
    )
    (total_occurrences,) = bounds.agg(sum_if(isnull("term"), "occurrences")).first()
    is_frequent = col("occurrences") * resolution >= total_occurrences
    return bounds.filter(isnotnull("term") & is_frequent).select(
        "term",
        col("occurrences").alias("occurrence_estimate"),
        lit(total_occurrences).cast("bigint").alias("total_occurrences"),
    )


def bounded_roc_auc(scores: DataFrame) -> DataFrame:
    """Estimate each run's ROC AUC with guaranteed bounds, without ranking the scores.

    Scores are binned at quantiles of the negative-class scores. Pairs from different bins have a
    known order, and each edge value gets its own bin, so ties on an edge are exact as well. Only
    pairs within the same open interval are uncertain: under 0.5% of pairs, for any distribution.
    """
    score = col("probability_low_rating")
    labelled = filter_labelled_scores(scores).withColumn(
        "probability_low_rating", F.abs(score)
    )
    num_bins = 2**_EDGE_BITS
    quantiles = expr(
        f"array({', '.join(f'{n / num_bins}D' for n in range(1, num_bins))})"
    )
    negative_score = when(col("actual_low_rating") == 0, score)
    edges = labelled.groupBy("job_name").agg(
        percentile_approx(negative_score, quantiles).alias("edges")
    )

    binned = lookup_join(labelled, materialize(edges), ["job_name"], stored=True)
    binned = binned.withColumn("below", lit(0))
    for bit in reversed(range(_EDGE_BITS)):
        step = f"IF(edges[below + {2**bit - 1}] < probability_low_rating, {2**bit}, 0)"
        binned = binned.withColumn("below", expr(f"below + {step}"))
    on_edge = get("edges", "below").eqNullSafe(score).alias("on_edge")
    bins = binned.groupBy("job_name", "below", on_edge).agg(*class_counts())

    higher_bins = (
        Window.partitionBy("job_name")
        .orderBy(desc("below"), desc("on_edge"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bins = bins.withColumn(
        "above", coalesce(F.sum("positives").over(higher_bins), lit(0))
    )
    pairs = F.sum("positives").cast("double") * F.sum("negatives")
    estimate = try_divide(F.sum(expr("negatives * (above + positives / 2)")), pairs)
    max_error = try_divide(
        sum_if(~col("on_edge"), expr("negatives * (positives / 2)")), pairs
    )
    lower = estimate - max_error
    upper = estimate + max_error
    return bins.groupBy("job_name").agg(
        *alias_columns(
            positive_rows=F.sum("positives"),
            negative_rows=F.sum("negatives"),
            auc_estimate=estimate,
            auc_lower=when(lower < 0, 0.0).otherwise(lower),
            auc_upper=when(upper > 1, 1.0).otherwise(upper),
        )
    )
