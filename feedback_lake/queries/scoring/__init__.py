"""Queries for batch scoring with a saved model and for product risk metrics."""

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.jobs.scoring import write_scores
from feedback_lake.models import low_rating
from feedback_lake.operators.scratch import scratch_path
from feedback_lake.plans import risk
from feedback_lake.queries import inputs
from feedback_lake.sources.tables import read_table


def _scored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return low_rating.score(
        inputs.facts(spark, data_dir), inputs.saved_model(spark, data_dir)
    )


def batch_score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the review fact table with the saved model, then write and return the scores."""
    facts = inputs.facts(spark, data_dir)
    model = inputs.saved_model(spark, data_dir)
    return write_scores(facts, model, scratch_path(spark, "scoring"))


def flagged_review_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five contributing terms for each review flagged by the saved model."""
    facts = inputs.facts(spark, data_dir)
    model = inputs.saved_model(spark, data_dir)
    return low_rating.explain_flagged_reviews(facts, model)


def follow_up_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten reviews by low-rating probability for each store and month."""
    return risk.follow_up_queue(
        _scored_facts(spark, data_dir), inputs.products(spark, data_dir)
    )


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted risk, volume, recent trend and the highest-risk review per product."""
    return risk.product_scorecard(
        _scored_facts(spark, data_dir), inputs.products(spark, data_dir)
    )


def product_risk_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 products with the highest predicted risk of a low rating."""
    predictions = read_table(spark, data_dir, "past_predictions")
    return risk.riskiest_products(predictions, inputs.products(spark, data_dir))


def product_risk_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted low ratings for products with 3+ held-out reviews."""
    predictions = read_table(spark, data_dir, "past_predictions")
    return risk.risk_dashboard(predictions, inputs.products(spark, data_dir))
