"""Deduplication by key and auditing of duplicate records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, count, min_by, when

from feedback_lake.operators.frames import alias_columns


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most `limit`
    rows per key regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_per_key(df, keys, order, 1, "_copy").drop("_copy")


def audit_duplicates(
    df: DataFrame,
    key: str,
    fingerprints: Mapping[str, Column],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Report each key's lowest `source_row`, duplicate and conflict counts, and differing fields.

    Fields are compared by their `fingerprints`, and identical rows are aggregated first. Rows that
    match the retained row fall in its group, which avoids a skewed self-join on hot keys.
    """
    hashes = {f"_hash_{name}": value for name, value in fingerprints.items()}
    variants = df.groupBy(key, *passthrough_cols, *alias_columns(**hashes)).agg(
        *alias_columns(first_row=F.min("source_row"), copies=count("*"))
    )
    differing_fields = [
        when(F.min(f"_hash_{name}") != F.max(f"_hash_{name}"), name)
        for name in sorted(fingerprints)
    ]
    return variants.groupBy(key).agg(
        *[min_by(name, "first_row").alias(name) for name in passthrough_cols],
        *alias_columns(
            kept_source_row=F.min("first_row"),
            duplicate_rows=F.sum("copies") - 1,
            conflicting_rows=F.sum("copies") - min_by("copies", "first_row"),
            differing_fields=array_compact(array(*differing_fields)),
        ),
    )
