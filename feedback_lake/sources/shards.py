"""Reader for the product crawl, delivered as a directory of Parquet shards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedback_lake.operators.frames import alias_columns, require_columns
from feedback_lake.schemas import PRODUCT_RECORD, RAW_PRODUCTS
from feedback_lake.sources.listing import file_offsets

_SHARD_PATTERN = "*.parquet"
_MAX_ROWS_PER_SHARD = 2**36


def read_product_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read all shards, adding `shard_name` and a `source_row` that orders rows across shards.

    If the shards already contain both columns, their existing values are preserved.
    """
    reader = spark.read.options(
        pathGlobFilter=_SHARD_PATTERN, recursiveFileLookup="true"
    )
    inferred_df = reader.parquet(path)
    require_columns(inferred_df, ["parent_asin"])
    if {"source_row", "shard_name"} <= set(inferred_df.columns):
        return reader.schema(RAW_PRODUCTS).parquet(path)

    shards_df = reader.schema(PRODUCT_RECORD).parquet(path)
    df = shards_df.select(
        "*", "_metadata.file_path", "_metadata.file_name", "_metadata.row_index"
    )
    offsets_df = file_offsets(spark, [path], _SHARD_PATTERN, lit(_MAX_ROWS_PER_SHARD))
    lineage_cols = alias_columns(
        source_row=col("file_offset") + col("row_index"), shard_name=col("file_name")
    )
    return df.join(offsets_df, "file_path").select(*lineage_cols, *PRODUCT_RECORD.names)
