"""Incremental table updates that process batches of raw reviews in ingestion order."""

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.jobs.gold import PRODUCT_MONTHLY
from feedback_lake.jobs.incremental import FactStore, IncrementalLake, upsert_products
from feedback_lake.jobs.training_sets import TrainingSets
from feedback_lake.operators.frames import from_dicts
from feedback_lake.operators.scratch import materialize, scratch_path
from feedback_lake.plans import gold
from feedback_lake.plans.reviews import filter_by_ingestion_date, fact_review
from feedback_lake.queries import inputs
from feedback_lake.sources.versions import VersionedTable

_MID_2023 = "2023-07-01"
_CHANGE_COLUMNS = """
    table_name string, inserted_rows bigint, updated_rows bigint, unchanged_rows bigint,
    review_total bigint, low_rating_total bigint
"""


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batches ingested before, during and after 2022, and return the fact table."""
    raw = inputs.raw_reviews(spark, data_dir)
    store = FactStore(spark, scratch_path(spark, "facts"))
    store.merge(filter_by_ingestion_date(raw, before="2022-01-01"))
    store.merge(filter_by_ingestion_date(raw, since="2022-01-01", before="2023-01-01"))
    store.merge(filter_by_ingestion_date(raw, since="2023-01-01"))
    return store.table.read().select(
        "review_id",
        "rating",
        "asin",
        "parent_asin",
        "user_id",
        "review_year",
        "helpful_vote",
        "verified_purchase",
        "first_ingested_at",
        "last_ingested_at",
    )


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a later crawl into the product dimension and return it with each product's changes."""
    table = VersionedTable(spark, scratch_path(spark, "products"))
    table.replace(inputs.products(spark, data_dir))
    return upsert_products(table, inputs.later_products(spark, data_dir))


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh mid-2023 monthly product metrics with later reviews and include previous counts."""
    raw = inputs.raw_reviews(spark, data_dir)
    products = materialize(inputs.products(spark, data_dir))
    root = scratch_path(spark, "product-monthly")
    lake = IncrementalLake(spark, root, keep_first=True, gold_tables=[PRODUCT_MONTHLY])
    table = lake.tables[PRODUCT_MONTHLY]
    join_keys = ["parent_asin", "review_month"]
    lake.refresh(filter_by_ingestion_date(raw, before=_MID_2023), products)
    before = table.read().selectExpr(
        *join_keys, "review_count AS previous_review_count"
    )
    lake.refresh(filter_by_ingestion_date(raw, since=_MID_2023), products)
    after = table.read().select(
        *join_keys,
        "review_count",
        "average_rating",
        "low_rating_count",
        "low_rating_pct",
        "helpful_vote_count",
    )
    return after.join(before, join_keys, "left").fillna({"previous_review_count": 0})


def lake_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a mid-2023 lake with later reviews and a new crawl, and report changes per table."""
    raw = inputs.raw_reviews(spark, data_dir)
    with inputs.scratch_namespace(spark) as (namespace, root):
        tables = IncrementalLake(spark, root)
        tables.lake.register(namespace)
        tables.refresh(
            filter_by_ingestion_date(raw, before=_MID_2023),
            inputs.products(spark, data_dir),
        )
        later_crawl = inputs.later_products(spark, data_dir)
        report = tables.refresh(
            filter_by_ingestion_date(raw, since=_MID_2023), later_crawl
        )
    return from_dicts(spark, report["tables"], _CHANGE_COLUMNS)


def training_set_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fingerprints of the end-of-2022 and current versions of the training table."""
    raw = inputs.raw_reviews(spark, data_dir)
    versions = TrainingSets(spark, scratch_path(spark, "training-sets"))
    versions.add(
        gold.model_training(
            fact_review(filter_by_ingestion_date(raw, before="2023-01-01"))
        )
    )
    versions.add(gold.model_training(fact_review(raw)))
    return versions.history()
