"""Data quality checks on raw landed review files, before any cleaning."""

import operator
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    md5,
    min_by,
    regexp_replace,
    substr,
    when,
)

from feedback_lake.functions.canonical import record_key
from feedback_lake.functions.json_values import has_key
from feedback_lake.operators.frames import alias_columns
from feedback_lake.operators.scratch import scratch_path
from feedback_lake.schemas import REVIEW_RECORD
from feedback_lake.sources import lines as line_sources
from feedback_lake.sources.checksums import compute_checksums
from feedback_lake.sources.jsonl import with_parsed_record
from feedback_lake.sources.listing import decode_path, list_file_paths
from feedback_lake.sources.storage import Location

_SCHEME_PATTERN = "^[^/]*/+"


def file_audit(spark: SparkSession, path: str) -> DataFrame:
    """Report each file's size and checksum, plus malformed and incomplete counts for data files.

    Files are identified by relative path and measured as stored, even if empty or truncated.
    `path` may also point to a line table holding a folder's contents.
    """
    reader = (
        _read_files_from_line_table
        if line_sources.is_line_table(path)
        else _read_stored_files
    )
    lines, checksums = reader(spark, path)
    is_complete = reduce(
        operator.and_, [has_key("record", key) for key in REVIEW_RECORD.names]
    )
    counts = with_parsed_record(lines).groupBy("file_name")
    counts = counts.agg(
        *alias_columns(
            line_count=count("*"),
            malformed=count_if("malformed"),
            incomplete=count("record") - count_if(is_complete),
        )
    )
    is_data = line_sources.is_data_file()
    files = checksums.join(counts, "file_name", "left").fillna(0)
    return files.select(
        "file_name",
        is_data.alias("is_data"),
        "line_count",
        "byte_count",
        "sha256",
        when(is_data, col("malformed")).alias("malformed_lines"),
        when(is_data, col("incomplete")).alias("incomplete_records"),
    )


def _read_stored_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the lines and checksums of files in storage, without shuffling the lines."""
    root = Location(spark, line_sources.resolve_latest_landing(spark, path))
    folder = root.uri() if root.is_folder() else root.uri().rpartition("/")[0]
    prefix_len = len(re.sub(_SCHEME_PATTERN, "", f"{folder}/"))
    files = {
        re.sub(_SCHEME_PATTERN, "", uri)[prefix_len:]: [uri]
        for uri in list_file_paths(spark, str(root))
    }
    full_path = regexp_replace(decode_path("_metadata.file_path"), _SCHEME_PATTERN, "")
    lines = spark.read.text(str(root), lineSep="\n", recursiveFileLookup=True).select(
        *alias_columns(
            file_name=substr(full_path, lit(prefix_len + 1)), line=col("value")
        )
    )
    return lines, compute_checksums(spark, files).withColumnRenamed("name", "file_name")


def _read_files_from_line_table(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return a line table's lines and checksums, rebuilding its files with a distributed sort."""
    lines = line_sources.read_line_table(spark, path, data_only=False)
    keyed_lines = lines.withColumn("name", md5("file_name"))
    folder = scratch_path(spark, "files")
    parts_by_file = {}
    sorted_lines = keyed_lines.orderBy("name", "line_no").select("name", "line")
    sorted_lines.write.partitionBy("name").text(folder, compression="none")
    for part in line_sources.sort_part_files(list_file_paths(spark, folder)):
        parts_by_file.setdefault(part.split("/")[-2].removeprefix("name="), []).append(
            part
        )
    file_names = keyed_lines.select("file_name", "name").distinct()
    return lines, compute_checksums(spark, parts_by_file).join(file_names, "name")


def deduplicate_records(lines: DataFrame) -> DataFrame:
    """Deduplicate by canonical JSON, returning each record's first line and occurrence count."""
    keyed_lines = lines.select(
        "line_no", "line", record_key("line").alias("record_key")
    )
    records = keyed_lines.groupBy("record_key").agg(
        *alias_columns(
            line_no=F.min("line_no"),
            line=min_by("line", "line_no"),
            copies=count("record_key"),
        )
    )
    # Malformed lines share the null key. Filter them after aggregating to parse each line once.
    return records.filter("copies > 0")
