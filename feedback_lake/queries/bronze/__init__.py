"""Queries that read, audit, sample and subset landed JSONL and the product crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedback_lake.errors import SampleError
from feedback_lake.jobs import landing, metadata_subset, samples
from feedback_lake.operators.frames import from_dicts
from feedback_lake.operators.scratch import materialize, scratch_path
from feedback_lake.plans import landed, products, sampling, subset
from feedback_lake.queries import inputs
from feedback_lake.schemas import RAW_REVIEWS
from feedback_lake.sources.jsonl import parse_products, parse_reviews
from feedback_lake.sources.tables import table_path

_LANDING_COLUMNS = """
    dataset_name string, saved_rows bigint, saved_bytes bigint, sha256 string,
    duplicate_rows bigint, source_bytes bigint, requested_bytes bigint, unmatched_keys bigint,
    unmatched_review_rows bigint
"""


def read_review_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed review lines into typed columns, keeping and flagging malformed lines."""
    fields = [
        name for name in RAW_REVIEWS.names if name not in ("source_row", "ingested_at")
    ]
    parsed = parse_reviews(inputs.review_lines(spark, data_dir))
    return parsed.select("line_no", "malformed", *fields)


def read_product_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed product lines into typed columns and add the price status."""
    return products.with_price(
        parse_products(inputs.product_lines(spark, data_dir))
    ).select(
        "line_no",
        "malformed",
        "parent_asin",
        "title",
        "main_category",
        "store",
        "price",
        expr("IF(malformed, NULL, price_status) AS price_status"),
        "average_rating",
        "rating_number",
        "categories",
        "feature_count",
        "image_count",
        "detail_count",
    )


def jsonl_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, checksum and defects of each file in the review landing directory."""
    return landed.file_audit(spark, table_path(data_dir, "review_lines"))


def raw_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate review records, ignoring JSON key order, whitespace and escaping."""
    return landed.deduplicate_records(inputs.review_lines(spark, data_dir))


def _open_byte_source(spark: SparkSession, data_dir: str) -> sampling.ByteSource:
    return sampling.ByteSource(spark, table_path(data_dir, "review_lines"))


def head_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the first 16 MiB of reviews (at most half the source) and return the sampled lines.

    If the source is too small to yield a complete line, nothing is written and the result is empty.
    """
    source = _open_byte_source(spark, data_dir)
    max_bytes = sampling.resolve_head_bytes(source)
    try:
        return samples.land_head(
            source, scratch_path(spark, "head-sample"), max_bytes
        ).lines
    except SampleError:
        return source.head(max_bytes)


def segment_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one seeded window from each of 32 source segments and return the sampled lines.

    If the source is too small for the windows, nothing is written and the result is empty.
    """
    source = _open_byte_source(spark, data_dir)
    window_bytes = sampling.resolve_window_bytes(source)
    if not window_bytes:
        return sampling.default_segment_sample(source)
    path = scratch_path(spark, "segment-sample")
    return samples.land_segments(
        source, path, sampling.SEGMENTS, window_bytes, sampling.SEED
    ).lines


def sample_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings and text length in the head and segment samples with the full source."""
    source = _open_byte_source(spark, data_dir)
    samples_by_name = {
        "head": source.head(sampling.resolve_head_bytes(source)),
        "segment": sampling.default_segment_sample(source),
    }
    return sampling.bias_report(inputs.review_lines(spark, data_dir), samples_by_name)


def _review_counts_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return subset.count_reviews_by_key(inputs.review_lines(spark, data_dir))


def reviewed_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product keys in landed reviews and whether each exists in the crawl."""
    return subset.reviewed_keys(
        _review_counts_by_key(spark, data_dir), inputs.crawl(spark, data_dir)
    )


def unmatched_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviewed product keys missing from the crawl, for the next crawl to fetch."""
    return subset.unmatched_keys(
        _review_counts_by_key(spark, data_dir), inputs.crawl(spark, data_dir)
    )


def shard_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows scanned and the rows matching a reviewed product in each crawl shard."""
    review_counts = materialize(_review_counts_by_key(spark, data_dir))
    crawl = inputs.crawl(spark, data_dir)
    return subset.shard_match_counts(crawl, subset.matching_rows(review_counts, crawl))


def product_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate product keys in the crawl and any conflicts between their records."""
    return products.audit_duplicate_products(inputs.crawl(spark, data_dir)).filter(
        "duplicate_rows > 0"
    )


def metadata_subset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the reviewed products as canonical JSONL and return the lines."""
    lines, _ = metadata_subset.land_subset(
        inputs.review_lines(spark, data_dir),
        inputs.crawl(spark, data_dir),
        scratch_path(spark, "metadata-subset"),
    )
    return lines


def metadata_subset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the subset's duplicate, conflict and coverage metrics."""
    review_counts = materialize(_review_counts_by_key(spark, data_dir))
    crawl = inputs.crawl(spark, data_dir)
    matches = materialize(subset.matching_rows(review_counts, crawl))
    path = scratch_path(spark, "metadata-coverage")
    coverage, _ = metadata_subset.write_coverage(review_counts, crawl, matches, path)
    return coverage


def metadata_subset_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, price statuses and categories of the reviewed products."""
    review_counts = materialize(_review_counts_by_key(spark, data_dir))
    return subset.validation(
        subset.select_reviewed_products(review_counts, inputs.crawl(spark, data_dir))
    )


def bronze_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land a review sample and its products, and summarise the two stored manifests."""
    source_paths = [
        table_path(data_dir, name) for name in ("review_lines", "raw_products")
    ]
    manifests = landing.land_bronze(spark, *source_paths, scratch_path(spark, "bronze"))
    reviews = manifests["reviews"]
    metadata = manifests["metadata"]
    coverage = metadata["coverage"]
    num_keyed = coverage["reviews_with_parent_asin"]
    num_matched = coverage["reviews_matched_to_metadata"]
    reviews |= {"dataset_name": "reviews", "duplicate_rows": reviews["repeated_rows"]}
    metadata |= {
        "dataset_name": "metadata",
        "duplicate_rows": coverage["duplicate_metadata_rows"],
        "unmatched_keys": coverage["unmatched_parent_asins_count"],
        "unmatched_review_rows": num_keyed - num_matched,
    }
    return from_dicts(spark, [reviews, metadata], _LANDING_COLUMNS)
