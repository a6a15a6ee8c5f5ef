"""List files as DataFrames without reading their contents."""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, replace, url_decode

# A listing of this many files is about 200 MB.
MAX_BROADCAST_FILES = 1_000_000


def list_files(spark: SparkSession, paths: list[str], pattern: str = "*") -> DataFrame:
    """Recursively list the non-hidden, non-empty files at the given paths."""
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup="true")
    return reader.format("binaryFile").load(paths)


def file_offsets(
    spark: SparkSession, paths: list[str], pattern: str, extent: Column
) -> DataFrame:
    """Return (file_path, extent, file_offset), where the offset sums all preceding files' extents.

    The unpartitioned window sorts one row per file by path. Spark already holds that listing in
    memory to plan any scan.
    """
    listing = list_files(spark, paths, pattern)
    files = listing.select("_metadata.file_path", extent.alias("extent"))
    offset = F.sum("extent").over(Window.orderBy("file_path")) - col("extent")
    files = files.withColumn("file_offset", offset)
    return broadcast(files) if listing.count() <= MAX_BROADCAST_FILES else files


def decode_path(uri: Column | str) -> Column:
    """Decode a percent-encoded file URI, preserving literal plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def list_file_paths(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the fully qualified paths of non-hidden files, including empty files."""
    return sorted(map(unquote, list_files(spark, [path]).inputFiles()))


def to_literal_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that readers treat it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
