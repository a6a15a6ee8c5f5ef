"""The Gold tables, their reconciliation, and descriptive reports over the fact table."""

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.jobs import gold as gold_job
from feedback_lake.jobs import reports, transform
from feedback_lake.operators.scratch import materialize, scratch_path
from feedback_lake.plans import analysis, gold, quality
from feedback_lake.plans.reviews import DEFAULT_CATEGORY, filter_category
from feedback_lake.queries import inputs
from feedback_lake.sources.sinks import read_parquet


def _category_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_category(inputs.facts(spark, data_dir), DEFAULT_CATEGORY)


def _create_table(name: str, df: DataFrame) -> DataFrame:
    with inputs.scratch_namespace(df.sparkSession) as (namespace, root):
        table = gold_job.create_table(namespace, root, name, df)
    return read_parquet(df.sparkSession, f"{root}/{name}", table.schema)


def gold_rating_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read the table of monthly rating metrics."""
    return _create_table(
        gold_job.RATING_MONTHLY, gold.rating_monthly(_category_facts(spark, data_dir))
    )


def gold_product_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read the table of metrics per product and month."""
    df = gold.product_monthly(
        _category_facts(spark, data_dir), inputs.products(spark, data_dir)
    )
    return _create_table(gold_job.PRODUCT_MONTHLY, df)


def gold_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read the labelled training table, split by reviewer."""
    return _create_table(
        gold_job.MODEL_TRAINING, gold.model_training(_category_facts(spark, data_dir))
    )


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create all three Gold tables and reconcile them against the source fact table."""
    facts = materialize(
        _category_facts(spark, data_dir).drop("title_clean", "text_clean", "asin")
    )
    products = inputs.products(spark, data_dir)
    with inputs.scratch_namespace(spark) as (namespace, root):
        return gold_job.create_and_reconcile(namespace, root, facts, products)


def gold_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciliation checks with the expected and actual value of each invariant."""
    return quality.gold_invariants(gold_reconciliation(spark, data_dir))


def training_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled review texts with reviewer buckets for building custom splits."""
    return gold.training_extract(_category_facts(spark, data_dir))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review texts and star ratings used to train the five-class baseline."""
    return gold.model_features(inputs.facts(spark, data_dir))


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per star rating."""
    return gold.rating_counts(inputs.facts(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return count, share, text length and verified share per star rating."""
    path = scratch_path(spark, "evidence")
    return reports.export_rating_distribution(inputs.facts(spark, data_dir), path)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating, low-rating share and verified share per month."""
    return analysis.monthly_trend(inputs.facts(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products with at least five reviews by their share of low ratings."""
    return analysis.product_summary(
        inputs.facts(spark, data_dir), inputs.products(spark, data_dir)
    )


def monthly_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the summary per month and star rating."""
    path = scratch_path(spark, "gold")
    return transform.export_monthly_summary(inputs.facts(spark, data_dir), path)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review, product and reviewer counts, low-rating and verified shares, and years."""
    return analysis.dataset_profile(
        inputs.facts(spark, data_dir), inputs.products(spark, data_dir)
    )


def category_store_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up low-rating metrics by category and store, including a grand total."""
    facts = inputs.facts(spark, data_dir)
    products = inputs.products(spark, data_dir)
    return analysis.category_store_rollup(facts, products)
