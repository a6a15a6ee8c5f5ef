"""Readers for train, validation and test splits written by any query engine."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedback_lake.operators.frames import from_dicts, require_columns, union_by_name
from feedback_lake.schemas import INT, STRING, TINYINT, struct
from feedback_lake.sources.listing import list_files, to_literal_path
from feedback_lake.sources.storage import Location

TRAINING_INPUT_SCHEMA = struct(
    review_id=STRING,
    user_id=STRING,
    parent_asin=STRING,
    review_text=STRING,
    rating=TINYINT,
    low_rating=INT,
)

# Metadata files that query engines write alongside data files. Data files may have no extension.
METADATA_SUFFIXES = (
    ".manifest",
    ".metadata",
    "manifest.json",
    "manifest.csv",
    "$folder$",
)


def read_split(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read a split's Parquet data files. Return an empty DataFrame if it has none."""
    uris = (
        list_files(spark, [path]).inputFiles() if Location(spark, path).exists() else []
    )
    all_files = [to_literal_path(uri) for uri in uris]
    data_files = [file for file in all_files if not file.endswith(METADATA_SUFFIXES)]
    if not data_files:
        return from_dicts(spark, [], TRAINING_INPUT_SCHEMA)
    paths = [path] if data_files == all_files else data_files
    split_df = spark.read.option("recursiveFileLookup", "true").parquet(*paths)
    require_columns(split_df, TRAINING_INPUT_SCHEMA.names)
    return split_df.select(*TRAINING_INPUT_SCHEMA.names)


def read_splits(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read the named splits and union them into one DataFrame with a `split_name` column."""
    return union_by_name(
        *[
            read_split(spark, path).withColumn("split_name", lit(name))
            for name, path in paths.items()
        ]
    )
