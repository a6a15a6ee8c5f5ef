"""Input loaders shared by the queries."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.models.text_model import TextModel
from feedback_lake.operators.scratch import scratch_path
from feedback_lake.plans.products import dim_product
from feedback_lake.plans.reviews import fact_review, low_rated_facts
from feedback_lake.sources.catalog import Namespace
from feedback_lake.sources.jsonl import parse_products, filter_well_formed
from feedback_lake.sources.lines import read_lines
from feedback_lake.sources.tables import read_raw_reviews, read_table, table_path


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw reviews."""
    return read_raw_reviews(spark, table_path(data_dir, "raw_reviews"))


def crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw product crawl."""
    return read_table(spark, data_dir, "raw_products")


def review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the landed review JSONL files."""
    return read_lines(spark, table_path(data_dir, "review_lines"))


def product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the landed product JSONL files."""
    return read_lines(spark, table_path(data_dir, "product_lines"))


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated reviews."""
    return fact_review(raw_reviews(spark, data_dir))


def low_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated one- and two-star reviews."""
    return low_rated_facts(raw_reviews(spark, data_dir))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned product dimension."""
    return dim_product(crawl(spark, data_dir))


def later_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned products from the later crawl."""
    return dim_product(
        filter_well_formed(parse_products(product_lines(spark, data_dir)))
    )


def saved_model(spark: SparkSession, data_dir: str) -> TextModel:
    """Load the previously published low-rating model."""
    return TextModel.load(spark, table_path(data_dir, "past_model_terms"))


@contextmanager
def scratch_namespace(spark: SparkSession) -> Iterator[tuple[Namespace, str]]:
    """Yield a catalog namespace and a scratch directory. Only the namespace is dropped on exit."""
    namespace = Namespace(
        spark, f"lake_{uuid.uuid4().hex}", scratch_path(spark, "namespace")
    )
    try:
        yield namespace, scratch_path(spark, "lake")
    finally:
        spark.sql(f"DROP DATABASE {namespace.name} CASCADE")
