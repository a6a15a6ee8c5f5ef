"""Approximate dashboard aggregates over the full dataset, each with a known error bound."""

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.plans import sketches
from feedback_lake.queries import inputs
from feedback_lake.sources.tables import read_table


def approx_reviewer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewer and product counts per month, per year and overall."""
    return sketches.approx_distinct_counts(read_table(spark, data_dir, "raw_reviews"))


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of review length per year and rating."""
    return sketches.text_length_quantiles(inputs.facts(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms in low-rated reviews."""
    return sketches.frequent_low_rating_terms(inputs.low_facts(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per training run, with guaranteed lower and upper bounds."""
    return sketches.bounded_roc_auc(
        read_table(spark, data_dir, "past_validation_scores")
    )
