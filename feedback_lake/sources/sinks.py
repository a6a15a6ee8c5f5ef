"""Parquet and CSV output."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from feedback_lake.operators.frames import input_bytes

# These options round-trip any string, except that empty strings are read back as null.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": "\\",
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_BYTES_PER_SLICE = 24 * 2**20
_MAX_SLICES = 32

# Characters that Spark percent-encodes in partition directory names.
_UNSAFE_PARTITION_CHARS = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def partition_path(columns: Sequence[str], values: Sequence) -> str:
    """Return a partition's directory relative to its table, with a trailing slash."""
    escaped_values = (
        _UNSAFE_PARTITION_CHARS.sub(lambda m: f"%{ord(m[0]):02X}", str(v))
        for v in values
    )
    return "".join(
        f"{column}={value}/" for column, value in zip(columns, escaped_values)
    )


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
    mode: str = "errorifexists",
    grouped: bool = False,
) -> None:
    """Write Snappy-compressed Parquet, optionally sorted by `order_by`.

    Unsorted output goes through `rebalance_for_write` unless `grouped` indicates that the data is
    already clustered, with few output partitions per task.
    """
    if order_by:
        sort_cols = [*partition_by, *order_by]
        df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    elif not grouped:
        df = rebalance_for_write(df, partition_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path, compression="snappy")


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance each output partition into a few slices. Spark splits oversized slices further.

    Applies only to output partitioned by year, where every task would otherwise write a small file
    per year. Other layouts have a few large partitions and do not justify the shuffle.
    """
    if "review_year" not in partition_by:
        return df
    num_slices = min(input_bytes(df) // _BYTES_PER_SLICE + 1, _MAX_SLICES)
    salted_df = df.withColumn("_slice", spark_partition_id() % num_slices)
    return salted_df.hint("rebalance", *partition_by, "_slice").drop("_slice")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory, partitioned or not, with the schema's types and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers, overwriting any previous export."""
    df.write.mode("overwrite").options(**CSV_DIALECT).csv(path)


def write_csv_report(
    summary_df: DataFrame, path: str, order_by: Sequence[str] = ()
) -> None:
    """Write a small summary as a single CSV file for manual inspection."""
    summary_df = summary_df.repartition(1)
    write_csv(
        summary_df.sortWithinPartitions(*order_by) if order_by else summary_df, path
    )
