"""Bronze ingestion from a large review source and product metadata, and audits of landed files."""

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.jobs import Report
from feedback_lake.jobs.metadata_subset import land_subset
from feedback_lake.jobs.samples import land_windows
from feedback_lake.operators.frames import as_dict
from feedback_lake.operators.scratch import frees_its_scratch
from feedback_lake.plans import landed, sampling
from feedback_lake.plans.reviews import DEFAULT_CATEGORY
from feedback_lake.plans.sampling import ByteSource
from feedback_lake.sources.lines import read_lines
from feedback_lake.sources.shards import read_product_shards
from feedback_lake.sources.sinks import partition_path
from feedback_lake.sources.versions import VersionedTable, Versions

DATASETS = ("reviews", "metadata")


def dataset_path(bronze_root: str, dataset: str, category: str) -> str:
    """Return the landing directory for a category's reviews or metadata."""
    return f"{bronze_root}/{dataset}/{partition_path(['category'], [category])}".rstrip(
        "/"
    )


@frees_its_scratch
def land_bronze(
    spark: SparkSession,
    review_file: str,
    shards_path: str,
    bronze_root: str,
    category: str = DEFAULT_CATEGORY,
    segments: int = sampling.SEGMENTS,
    window_bytes: int | None = None,
    seed: int = sampling.SEED,
) -> Report:
    """Land a segment sample of the reviews and the matching product metadata, with manifests.

    Only the sampled bytes of the review file are read. The window size defaults to the smaller of
    1 MiB and half a segment, so a tiny source gives an empty sample. Each dataset's previous
    version stays current until the new one is complete. Returns both stored manifests.
    """
    source = ByteSource(spark, review_file)
    metadata_df = read_product_shards(spark, shards_path)
    if window_bytes is None:
        window_bytes = sampling.resolve_window_bytes(source, segments)
        start_offsets = (
            source.window_starts(segments, window_bytes, seed) if window_bytes else [0]
        )
    else:
        start_offsets = source.window_starts(segments, window_bytes, seed)
    paths = {
        dataset: dataset_path(bronze_root, dataset, category) for dataset in DATASETS
    }
    sample_manifest = land_windows(
        source, paths["reviews"], start_offsets, window_bytes, seed
    ).manifest
    lineage = {
        "source_path": shards_path,
        "reviews_path": sample_manifest["saved_path"],
    }
    land_subset(
        read_lines(spark, sample_manifest["saved_path"]),
        metadata_df,
        paths["metadata"],
        lineage,
        True,
    )
    return {
        dataset: Versions(spark, path).manifest() for dataset, path in paths.items()
    }


@frees_its_scratch
def audit_files(spark: SparkSession, reviews_path: str, output: str) -> Report:
    """Write the size, checksum and bad-record counts of each file in a review landing directory."""
    table = VersionedTable(spark, output)
    version = table.replace(landed.file_audit(spark, reviews_path))
    return {
        "audit_path": str(table.folder(version)),
        **as_dict(_summarize_audit(table.read(version))),
    }


def _summarize_audit(audit_df: DataFrame) -> DataFrame:
    metric_cols = ("line_count", "byte_count", "malformed_lines", "incomplete_records")
    sum_exprs = [f"coalesce(sum({name}), 0) AS {name}" for name in metric_cols]
    return audit_df.selectExpr("count(*) AS files", *sum_exprs)
