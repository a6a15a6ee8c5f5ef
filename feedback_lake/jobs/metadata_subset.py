"""Ingestion of product metadata, filtered to the products referenced by the landed reviews."""

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.jobs import Report
from feedback_lake.operators.frames import as_dict, materialize_summary
from feedback_lake.operators.scratch import frees_its_scratch, materialize
from feedback_lake.plans import products, subset
from feedback_lake.session import run_concurrently
from feedback_lake.sources.lines import read_lines, write_lines
from feedback_lake.sources.shards import read_product_shards
from feedback_lake.sources.storage import Location
from feedback_lake.sources.versions import Versions


@frees_its_scratch
def metadata_subset(
    spark: SparkSession, reviews_path: str, shards_path: str, output: str
) -> Report:
    """Filter product metadata to the reviewed products and write it as canonical JSONL.

    The previous version stays current until the new one is complete.
    """
    metadata_df = read_product_shards(spark, shards_path)
    lineage = {"source_path": shards_path, "reviews_path": reviews_path}
    _, manifest = land_subset(
        read_lines(spark, reviews_path), metadata_df, output, lineage
    )
    return manifest


def land_subset(
    review_lines_df: DataFrame,
    metadata_df: DataFrame,
    output: str,
    lineage: Report | None = None,
    with_sha256: bool = False,
) -> tuple[DataFrame, Report]:
    """Write the subset as a new version of `output` and return its lines and manifest.

    The metadata is filtered to the reviewed keys in one scan, and later steps reuse the result.
    """
    spark = metadata_df.sparkSession
    versions = Versions(spark, output)
    version = versions.next_number()
    version_dir = versions.folder(version)

    review_counts_df = materialize(subset.count_reviews_by_key(review_lines_df))
    matched_df = materialize(subset.matching_rows(review_counts_df, metadata_df))
    products_df = materialize(
        subset.with_line(products.deduplicate_products(matched_df))
    )
    lines_df = products_df.selectExpr(
        "product_key AS parent_asin", "source_row", "line"
    )
    write_report, (coverage_df, shard_counts), validation = run_concurrently(
        spark,
        lambda: write_lines(lines_df, "parent_asin", version_dir, with_sha256),
        lambda: write_coverage(
            review_counts_df, metadata_df, matched_df, str(version_dir / "reports")
        ),
        lambda: _write_validation(products_df, version_dir / "reports"),
    )
    reports = {
        "coverage": as_dict(coverage_df),
        "shards": shard_counts,
        "validation": validation,
    }
    manifest = (lineage or {}) | reports | write_report
    versions.publish(version, manifest)
    return lines_df, manifest


def write_coverage(
    review_counts_df: DataFrame,
    metadata_df: DataFrame,
    matched_df: DataFrame,
    output: str,
) -> tuple[DataFrame, list[Report]]:
    """Write and return coverage metrics and per-shard match counts. Also write unmatched keys."""
    report_dir = Location(metadata_df.sparkSession, output)
    shard_counts = (
        subset.shard_match_counts(metadata_df, matched_df)
        .toArrow()
        .sort_by("shard_name")
        .to_pylist()
    )
    scanned_count = sum(shard["source_rows"] for shard in shard_counts)
    unmatched_df = subset.unmatched_keys(review_counts_df, matched_df)
    coverage_df, _ = run_concurrently(
        metadata_df.sparkSession,
        lambda: materialize_summary(
            subset.coverage(review_counts_df, matched_df, scanned_count)
        ),
        lambda: unmatched_df.write.json(str(report_dir / "unmatched_keys")),
    )
    details = {
        "shards": shard_counts,
        "unmatched_keys_path": str(report_dir / "unmatched_keys"),
    }
    (report_dir / "coverage.json").write_json(as_dict(coverage_df) | details)
    return coverage_df, shard_counts


def _write_validation(products_df: DataFrame, report_dir: Location) -> Report:
    """Return counts for the manifest. Category counts can be large, so write them separately."""
    path = str(report_dir / "main_categories")
    subset.category_counts(products_df).write.json(path)
    report: Report = {"main_categories_path": path}
    for section, item, count in subset.value_counts(products_df).collect():
        report.setdefault(section, {})[item] = count
    return report
