"""Streaming file sources, including replay of a stored table as a stream."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedback_lake.operators.scratch import scratch_path
from feedback_lake.session import get_shuffle_partitions
from feedback_lake.sources.lines import DATA_SUFFIX
from feedback_lake.sources.storage import Location

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3

_MIN_BYTES_PER_TASK = 2**19


def read_lines_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream (file_name, line) rows from `*.jsonl` files as they arrive in a directory."""
    reader = spark.readStream.options(
        pathGlobFilter=f"*{DATA_SUFFIX}",
        recursiveFileLookup="true",
        lineSep="\n",
        maxFilesPerTrigger=files_per_batch,
    )
    return reader.text(path).selectExpr("_metadata.file_name", "value AS line")


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def estimate_replay_parallelism(
    spark: SparkSession, path: str, num_batches: int = REPLAY_BATCHES
) -> int:
    """Estimate the tasks per replay batch, capped at the session's shuffle partition count."""
    num_tasks = math.ceil(
        Location(spark, path).size() / num_batches / _MIN_BYTES_PER_TASK
    )
    return max(1, min(num_tasks, get_shuffle_partitions(spark)))


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream all rows of a stored table in about `num_batches` batches, e.g. for a backfill.

    Batches consist of whole files, so a table with too few is first copied into smaller files.
    """
    reader = spark.read.schema(schema)
    df = reader.parquet(path)
    if len(df.inputFiles()) < num_batches or not Location(spark, path).is_folder():
        rows_per_file = math.ceil(
            df.count()
            / num_batches
            / estimate_replay_parallelism(spark, path, num_batches)
        )
        path = scratch_path(spark, "replay")
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = reader.parquet(path)
    return read_parquet_stream(
        spark, path, schema, math.ceil(len(df.inputFiles()) / num_batches)
    )
