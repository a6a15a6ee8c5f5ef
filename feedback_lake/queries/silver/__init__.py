"""Queries that build, publish and validate the Silver tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.errors import CoverageError
from feedback_lake.jobs import silver, transform
from feedback_lake.operators.frames import from_dicts, materialize_summary
from feedback_lake.operators.joins import lookup_join
from feedback_lake.operators.scratch import materialize, scratch_path
from feedback_lake.plans import quality, reviews
from feedback_lake.queries import inputs
from feedback_lake.sources.tables import read_table, table_path

_PUBLICATION_COLUMNS = (
    "fact_review_rows bigint, dim_product_rows bigint, unmatched_review_rows bigint,"
    " published boolean"
)
_CATEGORY_COLUMNS = """
    run_no int, category string, published boolean, review_rows bigint, low_rating_rows bigint,
    priced_review_rows bigint, unmatched_review_rows bigint, partition_count bigint,
    dim_product_rows bigint
"""
_QUALITY_COLUMNS = """
    input_rows bigint, malformed_json_rows bigint, invalid_rating_rows bigint,
    empty_text_rows bigint, missing_parent_asin_rows bigint, missing_user_id_rows bigint,
    invalid_timestamp_rows bigint, valid_rows_before_deduplication bigint,
    duplicate_rows_removed bigint, output_rows bigint, verified_purchase_rate double,
    median_text_length int, rating_distribution array<bigint>, min_review_timestamp timestamp,
    max_review_timestamp timestamp
"""


def silver_fact_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review fact table: valid raw reviews, cleaned, assigned IDs and deduplicated."""
    return inputs.facts(spark, data_dir)


def silver_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension: one cleaned row per product, with its price status."""
    return inputs.products(spark, data_dir)


def review_text_nfkc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw review's NFKC-normalized text and whether normalization changed it."""
    return reviews.audit_nfkc_changes(inputs.raw_reviews(spark, data_dir))


def review_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw reviews and return the validation rules each one violates."""
    raw_reviews = read_table(spark, data_dir, "raw_reviews")
    quarantined = silver.quarantine_rejects(raw_reviews, scratch_path(spark, "silver"))
    return quarantined.select("source_row", *reviews.violations())


def review_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated review with its retained record and conflicting duplicate count."""
    return reviews.audit_duplicate_reviews(inputs.raw_reviews(spark, data_dir))


def unmatched_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish Silver and return any reviews that fail the product coverage check."""
    facts = inputs.facts(spark, data_dir)
    products = inputs.products(spark, data_dir)
    try:
        silver.publish_silver(facts, products, scratch_path(spark, "silver"))
    except CoverageError as exc:
        return exc.reviews
    return facts.select(*quality.UNMATCHED_COLUMNS).limit(0)


def fact_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact table's duplicate IDs, missing values, invalid ratings and time range."""
    return quality.fact_integrity(inputs.facts(spark, data_dir))


def product_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the product dimension's duplicate keys, missing attributes and price statuses."""
    return quality.product_integrity(inputs.products(spark, data_dir))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proportion of fact rows with a match in the product dimension."""
    return quality.join_coverage(
        inputs.facts(spark, data_dir), inputs.products(spark, data_dir)
    )


def bronze_to_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver from the landed JSONL and return the row counts and publish status."""
    paths = [table_path(data_dir, name) for name in ("review_lines", "product_lines")]
    try:
        report = silver.bronze_to_silver(spark, *paths, scratch_path(spark, "silver"))
    except CoverageError as exc:
        report = exc.report
    return from_dicts(spark, [report], _PUBLICATION_COLUMNS)


def silver_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register Silver, then count rows per partition using the catalog tables."""
    with inputs.scratch_namespace(spark) as (namespace, root):
        silver.write_silver(
            inputs.facts(spark, data_dir), inputs.products(spark, data_dir), root
        )
        silver.register_silver(spark, root, namespace.name)
        facts = namespace.table(silver.FACTS)
        products = namespace.table(silver.PRODUCTS)
        return materialize_summary(silver.partition_inventory(facts, products))


def silver_category_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two categories to one Silver lake and profile both after each of three runs.

    The first run loads the landed JSONL as accessories. The other two load the raw tables as
    electronics: first in full, which may fail the coverage check, then without unmatched reviews.
    """
    categories = ("Accessories", reviews.DEFAULT_CATEGORY)
    rows = []
    landing_paths = [
        table_path(data_dir, name) for name in ("review_lines", "product_lines")
    ]
    facts = materialize(inputs.facts(spark, data_dir))
    products = materialize(inputs.products(spark, data_dir))
    matched_facts = lookup_join(
        facts, products, ["parent_asin"], "left_semi", stored=True
    )
    root = scratch_path(spark, "silver")
    runs = [
        partial(silver.bronze_to_silver, spark, *landing_paths, root, categories[0]),
        partial(silver.publish_silver, facts, products, root, stored=True),
        partial(silver.publish_silver, matched_facts, products, root, stored=True),
    ]
    for run_no, run in enumerate(runs, 1):
        try:
            published = run()["published"]
        except CoverageError:
            published = False
        profiles = silver.category_profiles(spark, root, categories)
        rows += [
            {"run_no": run_no, "published": published, **profile}
            for profile in profiles
        ]
    return from_dicts(spark, rows, _CATEGORY_COLUMNS)


def review_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and the small Gold tables from review JSONL, and return the quality report."""
    source = table_path(data_dir, "review_lines")
    root = scratch_path(spark, "transform")
    return from_dicts(
        spark, [transform.transform_reviews(spark, source, root)], _QUALITY_COLUMNS
    )
