"""Many-to-one joins for skewed data, where a single join key may hold a third of the rows."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from feedback_lake.operators.frames import estimated_bytes
from feedback_lake.operators.scratch import cached, materialize
from feedback_lake.session import get_shuffle_partitions

MAX_HOT_KEYS = 1000
MAX_SALT_BUCKETS = 2**16

SALT_COLUMN = "_slice"

_MIN_PARTITION_BYTES = 2**18


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a join key, and the number of salt buckets for each.

    The listed values affect only the partition balance of a join, never its result.
    """

    key: str
    slices: Mapping[Any, int]

    @classmethod
    def of(cls, df: DataFrame, key: str, exact: bool = True) -> "HotKeys":
        """Find candidate hot keys with a fixed-size sketch and count them to allocate salt buckets.

        If `exact` is false, use the sketch's upper-bound estimates to skip the second pass.
        """
        num_partitions = get_shuffle_partitions(df.sparkSession)
        max_keys = min(2 * num_partitions, MAX_HOT_KEYS)
        min_support = 1 / max_keys
        if exact:
            (candidates,) = df.stat.freqItems([key], min_support).first()
            counts = (
                df.groupBy(when(col(key).isin(candidates), col(key))).count().collect()
            )
            total_rows = sum(count for _, count in counts)
        else:
            # This sketch size keeps the error under half of min_support, so no hot key is missed.
            sketch = f"approx_top_k({key}, {max_keys}, {6 * max_keys})"
            total_rows, counts = df.selectExpr("count(*)", sketch).first()
        total_buckets = min(8 * num_partitions, MAX_SALT_BUCKETS)
        bucket_counts = {
            value: math.ceil(total_buckets * count / total_rows)
            for value, count in counts
            if value is not None and count >= min_support * total_rows
        }
        return cls(key, bucket_counts)

    def sliced(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Assign each row of a hot key to a salt bucket by hashing `spread_by`.

        The hash includes the input partition ID to spread exact duplicates across buckets. Unlike
        a random salt, it is stable across task retries.
        """
        salt = F.hash(spread_by, spark_partition_id())
        return rows.withColumn(SALT_COLUMN, pmod(salt, self._slice_count()))

    def join(
        self,
        salted: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        extra_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Join salted rows to `lookup`, replicating only its hot-key rows, once per salt bucket."""
        max_salt = self._slice_count() - 1
        replicated = lookup.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt)))
        return salted.join(replicated, [self.key, *extra_keys, SALT_COLUMN], how).drop(
            SALT_COLUMN
        )

    def _slice_count(self) -> Column:
        if not self.slices:
            return lit(1)
        key = col(self.key)
        bucket_counts = create_map(
            *[lit(x) for entry in self.slices.items() for x in entry]
        )
        return when(key.isin(list(self.slices)), bucket_counts[key]).otherwise(1)


@contextmanager
def repeated_lookups(
    rows: DataFrame, key: str, spread_by: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the same materialized rows to a new lookup on each iteration.

    The rows are salted, shuffled and sorted once, so each join shuffles only its lookup.
    """
    hot_keys = HotKeys.of(rows, key)
    max_partitions = estimated_bytes(rows) // _MIN_PARTITION_BYTES + 1
    num_partitions = min(get_shuffle_partitions(rows.sparkSession), max_partitions)
    partitioned = hot_keys.sliced(rows, spread_by).repartition(
        num_partitions, key, SALT_COLUMN
    )
    with cached(
        partitioned.sortWithinPartitions(key, SALT_COLUMN), eager=True
    ) as salted:
        yield partial(hot_keys.join, salted)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "review_id",
    stored: bool = False,
) -> DataFrame:
    """Join `rows` to a `lookup` with one row per key: broadcast if it is small, otherwise salted.

    Salting detects skew on the first join key and therefore reads `rows` twice. They are first
    materialized to a scratch table, unless `stored` indicates that they are already materialized.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    if not stored:
        rows = materialize(rows)
    hot_keys = HotKeys.of(rows, keys[0])
    return hot_keys.join(hot_keys.sliced(rows, spread_by), lookup, how, keys[1:])
