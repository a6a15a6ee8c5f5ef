"""Jobs that publish, register and validate the Silver star schema."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, format_string, isnull, lit

from feedback_lake.errors import CoverageError
from feedback_lake.functions.numbers import total, sum_if
from feedback_lake.jobs import Report
from feedback_lake.operators.frames import (
    as_dict,
    from_dicts,
    alias_columns,
    combine_summaries,
    union_by_name,
)
from feedback_lake.operators.scratch import frees_its_scratch, materialize
from feedback_lake.plans import gold, quality, reviews
from feedback_lake.plans.products import dim_product
from feedback_lake.plans.reviews import DEFAULT_CATEGORY
from feedback_lake.schemas import DIM_PRODUCT, FACT_PARTITIONS, FACT_REVIEW
from feedback_lake.session import run_concurrently
from feedback_lake.sources.catalog import Namespace
from feedback_lake.sources.jsonl import (
    parse_products,
    parse_reviews,
    filter_well_formed,
)
from feedback_lake.sources.lines import read_lines
from feedback_lake.sources.sinks import read_parquet, write_parquet
from feedback_lake.sources.upserts import stage_upsert
from feedback_lake.sources.versions import Lake, VersionedTable

FACTS, PRODUCTS = "fact_review", "dim_product"


@frees_its_scratch
def bronze_to_silver(
    spark: SparkSession,
    reviews_path: str,
    metadata_path: str,
    silver_root: str,
    category: str = DEFAULT_CATEGORY,
    whole_seconds: bool = False,
) -> Report:
    """Publish one Silver category from Bronze JSONL, failing if a review has no matching product.

    The tables are materialized in scratch space, so the coverage check validates exactly the data
    that gets published and the JSON is parsed only once. `whole_seconds` truncates `review_ts` for
    consumers that do not support milliseconds.
    """
    raw_reviews = filter_well_formed(parse_reviews(read_lines(spark, reviews_path)))
    raw_products = filter_well_formed(parse_products(read_lines(spark, metadata_path)))
    facts, products = run_concurrently(
        spark,
        lambda: materialize(
            reviews.fact_review(raw_reviews, category).drop("review_text")
        ),
        lambda: materialize(dim_product(raw_products)),
    )
    if whole_seconds:
        facts = reviews.truncate_to_seconds(facts)
    row_counts = _count_rows(facts, products)
    facts = reviews.as_facts(facts, category)
    try:
        return row_counts | publish_silver(
            facts, products, silver_root, category, stored=True
        )
    except CoverageError as error:
        error.report |= row_counts
        raise


def publish_silver(
    facts: DataFrame,
    products: DataFrame,
    silver_root: str,
    category: str = DEFAULT_CATEGORY,
    stored: bool = False,
) -> Report:
    """Overwrite one category's fact partitions and upsert its products.

    Raises `CoverageError` without modifying Silver if any fact has no matching product. Both tables
    are staged and then published atomically, so a failed write leaves the previous versions in
    place. Other categories keep their files and products.
    """
    unmatched_reviews = materialize(quality.unmatched_reviews(facts, products, stored))
    if unmatched_count := unmatched_reviews.count():
        raise CoverageError(unmatched_reviews, unmatched_count)
    lake = Lake(facts.sparkSession, silver_root)
    product_table = lake.member(PRODUCTS)
    fact_table = lake.member(FACTS, FACT_PARTITIONS)
    facts = facts.withColumn("category", lit(category)).select(*FACT_REVIEW.names)
    category_partitions = [
        values for values in fact_table.partitions() if values[0] == category
    ]
    versions = run_concurrently(
        lake.spark,
        lambda: fact_table.stage(facts, only=category_partitions),
        lambda: stage_upsert(product_table, products, ["parent_asin"]).version,
    )
    lake.publish(dict(zip((FACTS, PRODUCTS), versions)))
    return {
        "unmatched_review_rows": 0,
        "published": True,
        "fact_review_path": str(fact_table.root),
        "dim_product_path": str(product_table.root),
    }


def _count_rows(facts: DataFrame, products: DataFrame) -> Report:
    return as_dict(
        combine_summaries(
            facts.selectExpr("count(*) AS fact_review_rows"),
            products.selectExpr("count(*) AS dim_product_rows"),
        )
    )


def write_silver(facts: DataFrame, products: DataFrame, silver_root: str) -> None:
    """Write both tables to new, unversioned Parquet directories, without a coverage check."""
    run_concurrently(
        facts.sparkSession,
        lambda: write_parquet(facts, f"{silver_root}/{FACTS}", FACT_PARTITIONS),
        lambda: write_parquet(products, f"{silver_root}/{PRODUCTS}"),
    )


def read_silver(spark: SparkSession, silver_root: str) -> list[DataFrame]:
    """Read the current fact and product tables, whether published, merged or plain Parquet."""
    return Lake(spark, silver_root).read({FACTS: FACT_REVIEW, PRODUCTS: DIM_PRODUCT})


def register_silver(spark: SparkSession, silver_root: str, namespace: str) -> Report:
    """Register the Silver tables in the catalog for SQL access.

    Entries for published and merged tables stay up to date automatically. For unversioned
    directories, rerun this to pick up new partitions.
    """
    catalog = Namespace(spark, namespace, silver_root)
    lake = Lake(spark, silver_root)
    table_specs = {PRODUCTS: (DIM_PRODUCT, ()), FACTS: (FACT_REVIEW, FACT_PARTITIONS)}
    for name, (schema, partition_by) in table_specs.items():
        if VersionedTable(spark, str(lake.root / name)).started():
            lake.member(name, partition_by)
        else:
            catalog.register(name, str(lake.root / name), schema, partition_by)
    if lake.versions():
        lake.register(catalog)
    return {table: catalog.qualified(table) for table in (FACTS, PRODUCTS)}


def partition_inventory(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return row and column counts for each fact partition and for the product table."""
    fact_partition_path = format_string("category=%s/review_year=%d", *FACT_PARTITIONS)
    table_specs = [
        (FACTS, facts, facts.groupBy(*FACT_PARTITIONS), fact_partition_path),
        (PRODUCTS, products, products.groupBy(), lit("")),
    ]
    return union_by_name(
        *[
            grouped.count().select(
                *alias_columns(
                    table_name=lit(name),
                    partition_path=partition_path,
                    row_count=col("count"),
                    column_count=lit(len(table.columns)),
                )
            )
            for name, table, grouped, partition_path in table_specs
        ]
    )


def category_profiles(
    spark: SparkSession, silver_root: str, categories: Sequence[str]
) -> list[Report]:
    """Report published review counts, product coverage and year partition counts per category."""
    if Lake(spark, silver_root).versions().get(FACTS):
        facts, products = read_silver(spark, silver_root)
    else:
        facts, products = (
            from_dicts(spark, [], schema) for schema in (FACT_REVIEW, DIM_PRODUCT)
        )
    product_lookup = products.selectExpr(
        "parent_asin", "price_status <=> 'valid' AS priced"
    )
    agg_exprs = alias_columns(
        review_rows=total("review_count"),
        low_rating_rows=total("low_rating_count"),
        priced_review_rows=sum_if(col("priced"), "review_count"),
        unmatched_review_rows=sum_if(isnull("priced"), "review_count"),
        partition_count=count_distinct("review_year"),
    )

    def profile_category(category: str) -> Report:
        totals = gold.aggregate_rating_totals(
            reviews.filter_category(facts, category), "parent_asin", "review_year"
        )
        stats = totals.join(product_lookup, "parent_asin", "left").agg(*agg_exprs)
        return {"category": category, **as_dict(stats)}

    profile_tasks = [partial(profile_category, category) for category in categories]
    product_count, *profiles = run_concurrently(spark, products.count, *profile_tasks)
    return [profile | {"dim_product_rows": product_count} for profile in profiles]


def check_silver(
    spark: SparkSession, silver_root: str, category: str = DEFAULT_CATEGORY
) -> Report:
    """Report integrity and join coverage metrics for the stored Silver tables."""
    facts, products = read_silver(spark, silver_root)
    return {
        "fact_integrity": as_dict(quality.fact_integrity(facts, category)),
        "product_integrity": as_dict(quality.product_integrity(products)),
        "join_coverage": as_dict(
            quality.join_coverage(reviews.filter_category(facts, category), products)
        ),
    }


def quarantine_rejects(raw: DataFrame, silver_root: str) -> DataFrame:
    """Quarantine rows that fail validation, with their raw values and all rejection reasons."""
    rejected = reviews.get_rejected_reviews(raw)
    path = f"{silver_root}/rejected_reviews"
    write_parquet(rejected.hint("rebalance"), path, mode="overwrite")
    return read_parquet(raw.sparkSession, path, rejected.schema)
