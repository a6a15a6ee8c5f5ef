"""Read landed JSONL as (line_no, file_name, line) rows and write new JSONL to the landing zone."""

from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    endswith,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    shiftleft,
    when,
)

from feedback_lake.functions.canonical import content_digest
from feedback_lake.functions.numbers import total
from feedback_lake.operators.frames import as_dict, alias_columns
from feedback_lake.schemas import LINES
from feedback_lake.sources.checksums import compute_checksums
from feedback_lake.sources.listing import file_offsets, list_file_paths
from feedback_lake.sources.storage import Location
from feedback_lake.sources.versions import Versions

DATA_SUFFIX = ".jsonl"
_DATA_FILES = f"*{DATA_SUFFIX}"

# `line_no` packs the file split's page offset (high bits) and the row index in the task (low bits).
_PAGE_BYTES = 256 * 2**10
_ROW_BITS = 31


def is_data_file() -> Column:
    """Return a predicate for rows from JSONL files, excluding manifests and partial uploads."""
    return endswith("file_name", lit(DATA_SUFFIX))


def line_bytes() -> Column:
    """Return the line's size in bytes, including the newline."""
    return octet_length("line").cast("bigint") + 1


def is_line_table(path: str) -> bool:
    """Return whether the path refers to a Parquet table of lines rather than raw JSONL."""
    return path.rstrip("/").endswith(".parquet")


def read_line_table(
    spark: SparkSession, path: str, data_only: bool = True
) -> DataFrame:
    """Read a Parquet table of lines without repartitioning it."""
    lines = spark.read.schema(LINES).parquet(path)
    return lines.filter(is_data_file()) if data_only else lines


def read_lines(spark: SparkSession, path: str, data_only: bool = True) -> DataFrame:
    """Read a JSONL file, a directory of JSONL files, or a `.parquet` table of their lines.

    `line_no` orders lines by file and position but is not consecutive. For files, the gaps depend
    on the input splits, so values are not comparable across scans. Only `*.jsonl` files are read
    unless `data_only` is false. A directory written by `land_lines` is read at its latest version.
    """
    if is_line_table(path):
        return read_line_table(spark, path, data_only)
    pattern = _DATA_FILES if data_only else "*"
    return _read_files(spark, [resolve_latest_landing(spark, path)], pattern)


def data_file_extents(spark: SparkSession, path: str) -> DataFrame:
    """Return (file_path, extent, file_offset): each data file's size and source offset in bytes."""
    landing_paths = [resolve_latest_landing(spark, path)]
    return file_offsets(spark, landing_paths, _DATA_FILES, col("_metadata.file_size"))


def resolve_latest_landing(spark: SparkSession, path: str) -> str:
    """Resolve a `land_lines` directory to its latest version, or return other paths unchanged."""
    versions = Versions(spark, path)
    latest = versions.latest()
    return str(versions.folder(latest)) if latest else path


def _read_files(spark: SparkSession, paths: list[str], pattern: str) -> DataFrame:
    text_df = spark.read.text(
        paths, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    metadata = col("_metadata")
    is_last_split = (
        metadata.file_block_start + metadata.file_block_length == metadata.file_size
    )
    page = when(
        is_last_split | (metadata.file_block_length >= _PAGE_BYTES),
        floor(metadata.file_block_start / _PAGE_BYTES),
    ).otherwise(
        raise_error(f"spark.sql.files.maxPartitionBytes is below {_PAGE_BYTES}")
    )
    lines = text_df.select(
        *alias_columns(
            file_path=metadata.file_path,
            file_name=metadata.file_name,
            page=page,
            row=monotonically_increasing_id() % 2**_ROW_BITS,
            line=col("value"),
        )
    )
    page_offsets = file_offsets(
        spark, paths, pattern, ceil(metadata.file_size / _PAGE_BYTES)
    )
    line_no = shiftleft(col("file_offset") + col("page"), _ROW_BITS) + col("row")
    numbered_lines = lines.join(page_offsets, "file_path").withColumn(
        "line_no", line_no
    )
    return numbered_lines.select(*LINES.names)


def sort_part_files(files: list[str]) -> list[str]:
    """Sort the part files from a single sorted write by partition index."""
    return sorted(
        files, key=lambda path: (int(path.rpartition("/")[2].split("-")[1]), path)
    )


def write_lines(
    lines: DataFrame, order_by: str, landing_dir: Location, with_sha256: bool
) -> dict[str, Any]:
    """Write the `line` column in order as new `*.jsonl` files and return their size and digest.

    The content digest is computed in parallel. SHA-256 runs in one task, so use it only on samples.
    """
    out_dir = landing_dir / "lines"
    lines.orderBy(order_by).select("line").write.text(str(out_dir), compression="none")
    for name in out_dir.names():
        if name.endswith(".txt"):
            (out_dir / name).rename(
                out_dir / f"{name.removesuffix('.txt')}{DATA_SUFFIX}"
            )

    written_lines = lines.sparkSession.read.text(str(out_dir), lineSep="\n").toDF(
        "line"
    )
    aggregations = alias_columns(
        saved_rows=count("*"),
        saved_bytes=total(line_bytes()),
        content_digest=content_digest("line"),
    )
    summary = {"saved_path": str(out_dir), **as_dict(written_lines.agg(*aggregations))}
    if with_sha256:
        files = sort_part_files(list_file_paths(lines.sparkSession, str(out_dir)))
        summary["sha256"] = compute_checksums(
            lines.sparkSession, {"lines": files}
        ).first()["sha256"]
    return summary | {"created_at": datetime.now(timezone.utc).isoformat()}


def land_lines(
    lines: DataFrame, order_by: str, output: str, manifest: dict[str, Any]
) -> dict[str, Any]:
    """Write a sample as a new version of `output` and return its published manifest."""
    versions = Versions(lines.sparkSession, output)
    version = versions.next_number()
    manifest = manifest | write_lines(
        lines, order_by, versions.folder(version), with_sha256=True
    )
    versions.publish(version, manifest)
    return manifest
