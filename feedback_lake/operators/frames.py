"""Helpers for reshaping DataFrames and working with fixed-size summaries."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, first, lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from feedback_lake.errors import MissingColumnsError


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `MissingColumnsError` listing any required columns that are missing."""
    existing = set(df.columns)
    if missing := [name for name in names if name not in existing]:
        raise MissingColumnsError(missing)


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which is based on file sizes and ignores filters."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(df: DataFrame) -> int:
    """Return the total estimated size of the leaf relations in a DataFrame's query plan."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column, preventing Spark from inlining its expression into downstream filters."""
    return df.withColumn(name, explode(array(expr)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine one-row summaries with different columns into one row, without a join."""
    unioned = union_by_name(*summaries)
    return unioned.agg(
        *[first(name, ignorenulls=True).alias(name) for name in unioned.columns]
    )


def as_dict(summary: DataFrame) -> dict[str, Any]:
    """Collect a one-row summary as a dict with timezone-aware timestamps."""
    (row,) = summary.toArrow().to_pylist()
    return row


def from_dicts(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from dicts, ignoring keys that are not in the schema."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize a fixed-size summary on the driver so it can be reused without recomputation."""
    return summary.sparkSession.createDataFrame(summary.toArrow(), summary.schema)


def build_spine(spark: SparkSession, **dimensions: Sequence[Any]) -> DataFrame:
    """Build a report spine with a row per combination of dimension values, with or without data."""
    spine = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        spine = spine.withColumn(name, explode(lit(list(values))))
    return spine.select(*dimensions)
