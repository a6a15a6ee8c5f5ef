"""CSV exports for analysts and dashboards, built from stored Silver tables and predictions."""

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.errors import ReconciliationError
from feedback_lake.jobs import Report
from feedback_lake.jobs.silver import read_silver
from feedback_lake.operators.frames import as_dict, materialize_summary
from feedback_lake.plans import analysis, metrics, risk
from feedback_lake.plans.reviews import DEFAULT_CATEGORY, filter_category
from feedback_lake.session import run_concurrently
from feedback_lake.sources.predictions import read_predictions
from feedback_lake.sources.sinks import write_csv, write_csv_report


def export_analysis(
    spark: SparkSession, silver_root: str, output: str, category: str = DEFAULT_CATEGORY
) -> Report:
    """Export rating distribution, monthly trend and product ranking; return summary statistics."""
    facts_df, products_df = read_silver(spark, silver_root)
    facts_df = filter_category(facts_df, category)
    trend_df = analysis.monthly_trend(facts_df)
    ranking_df = analysis.product_summary(facts_df, products_df)
    profile, *_ = run_concurrently(
        spark,
        lambda: as_dict(analysis.dataset_profile(facts_df, products_df)),
        lambda: export_rating_distribution(facts_df, output),
        lambda: write_csv_report(
            trend_df, f"{output}/monthly_trend_csv", ["review_month"]
        ),
        lambda: write_csv(ranking_df, f"{output}/product_summary_csv"),
    )
    return profile


def export_rating_distribution(facts_df: DataFrame, output: str) -> DataFrame:
    """Write the rating distribution as CSV and return it."""
    distribution_df = materialize_summary(analysis.rating_distribution(facts_df))
    write_csv_report(distribution_df, f"{output}/rating_distribution_csv", ["rating"])
    return distribution_df


def export_product_risk(
    spark: SparkSession, predictions_path: str, silver_root: str, output: str
) -> Report:
    """Reconcile a run's predictions, then export the risk dashboard and 25 riskiest products."""
    predictions_df = read_predictions(spark, predictions_path)
    reconciliation = as_dict(metrics.prediction_reconciliation(predictions_df))
    if not reconciliation["reconciled"]:
        raise ReconciliationError(
            f"some predictions fall in no cell of the matrix: {reconciliation}"
        )
    _, products_df = read_silver(spark, silver_root)
    write_csv(
        risk.risk_dashboard(predictions_df, products_df), f"{output}/product_risk_csv"
    )
    riskiest_df = risk.riskiest_products(predictions_df, products_df)
    write_csv_report(riskiest_df, f"{output}/riskiest_products_csv", ["risk_rank"])
    return reconciliation
