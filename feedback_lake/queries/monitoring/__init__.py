"""Data quality and drift monitoring queries."""

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.models import coverage
from feedback_lake.plans import monitoring
from feedback_lake.queries import inputs
from feedback_lake.sources.tables import read_table


def load_quality_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality by ingestion month and flag rejection rates above 10%."""
    return monitoring.load_quality_alarms(inputs.raw_reviews(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly score drift, using the first month as the baseline."""
    return monitoring.score_drift(read_table(spark, data_dir, "past_predictions"))


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved model's out-of-vocabulary rate for each review year."""
    terms = read_table(spark, data_dir, "past_model_terms")
    return coverage.vocabulary_drift(inputs.facts(spark, data_dir), terms)
