"""Confidence intervals for the test metrics, using a cluster bootstrap over reviewers."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, percentile, pmod, when

from feedback_lake.functions.numbers import or_zero, total
from feedback_lake.operators.frames import alias_columns, union_by_name
from feedback_lake.operators.scratch import materialize
from feedback_lake.plans.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    metric_columns,
    filter_valid_labels,
)

METRICS = ("accuracy", "precision", "recall", "f1")

_PROFILES_PER_BLOCK = 1000


def bootstrap_intervals(
    predictions: DataFrame,
    n_resamples: int = 2000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute each metric and its percentile bootstrap interval, resampling by reviewer.

    Reviewers with the same confusion matrix (a profile) are interchangeable, so a resample only
    needs a count per profile. The counts come from a two-stage multinomial draw, first across
    blocks of profiles and then within each block. This is an exact bootstrap whose cost scales
    with the number of profiles rather than the number of rows.
    """
    reviewers = (
        filter_valid_labels(predictions)
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
    )
    profiles = materialize(
        reviewers.agg(*confusion_counts()).groupBy(*CONFUSION_CELLS).count()
    )
    observed = profiles.agg(
        *[total(col(cell) * col("count")).alias(cell) for cell in CONFUSION_CELLS]
    )
    metric_values = (
        union_by_name(
            observed, _resample_confusion_matrices(profiles, n_resamples, seed)
        )
        .select("resample", *metric_columns(*METRICS))
        .unpivot("resample", list(METRICS), "metric_name", "value")
    )
    resampled_value = when(isnotnull("resample"), col("value"))
    tail_prob = (1 - confidence) / 2
    return metric_values.groupBy("metric_name").agg(
        *alias_columns(
            metric_value=F.max(when(isnull("resample"), col("value"))),
            interval_lower=or_zero(percentile(resampled_value, tail_prob)),
            interval_upper=or_zero(percentile(resampled_value, 1 - tail_prob)),
        )
    )


def _resample_confusion_matrices(
    profiles: DataFrame, n_resamples: int, seed: int
) -> DataFrame:
    """Return one confusion matrix per bootstrap resample."""
    cells = list(CONFUSION_CELLS)
    block_count = max(math.ceil(profiles.count() / _PROFILES_PER_BLOCK), 4)
    blocks = profiles.withColumn("block", pmod(F.hash(*cells), lit(block_count)))
    block_sizes = np.zeros(block_count, np.int64)
    for block, size in blocks.groupBy("block").sum("count").collect():
        block_sizes[block] = size

    def resample_block(block: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        block = block.sort_by([(cell, "ascending") for cell in cells])
        # Every block repeats the same seeded first-stage draw and selects its own column.
        reviewer_count = block_sizes.sum()
        sample_sizes = np.random.default_rng(seed).multinomial(
            reviewer_count, block_sizes / reviewer_count, n_resamples
        )
        probs = block["count"].to_numpy() / block_sizes[block_id]
        counts = np.random.default_rng([seed, block_id + 1]).multinomial(
            sample_sizes[:, block_id], probs
        )
        sums = {cell: counts @ block[cell].to_numpy() for cell in cells}
        return pa.table({"resample": np.arange(n_resamples), **sums})

    schema = ", ".join(f"{name} bigint" for name in ("resample", *cells))
    partial_sums = blocks.groupBy("block").applyInArrow(resample_block, schema)
    return partial_sums.groupBy("resample").agg(
        *[F.sum(cell).alias(cell) for cell in cells]
    )
