"""Distributed running totals and ranks for windows too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from feedback_lake.operators.scratch import materialize

_PART_BITS = 14


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    measures: Mapping[str, Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's inclusive running sum as `<name>` and its overall sum as `<name>_total`.

    Sums are partitioned by `within`, and `order` must have no ties within a group. A constant
    measure of 1 gives a rank. To distribute large groups across tasks, sorted rows are split into
    chunks of at most 2**14, and each chunk's running sum is offset by the preceding chunks' totals.
    """
    # The sort samples its range boundaries, so materialize to give both passes the same chunks.
    chunk_id = shiftright(monotonically_increasing_id(), _PART_BITS)
    sorted_df = materialize(
        df.orderBy(*within, *order).withColumn("_position", chunk_id)
    )
    sorted_df = sorted_df.withColumn("_part", struct("_position", *within))

    chunk_totals = sorted_df.groupBy("_part").agg(
        *[F.sum(c).alias(name) for name, c in measures.items()]
    )
    group_window = Window.partitionBy(*[f"_part.{name}" for name in within])
    offset_window = group_window.orderBy("_part._position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = chunk_totals.select(
        "_part",
        *[
            coalesce(F.sum(name).over(offset_window), lit(0)).alias(f"_{name}")
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in measures],
    )

    chunk_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.sum(c).over(chunk_window) + col(f"_{name}")
        for name, c in measures.items()
    }
    temp_cols = ["_part", "_position", *[f"_{name}" for name in measures]]
    return sorted_df.join(offsets, "_part", "left").withColumns(sums).drop(*temp_cols)
