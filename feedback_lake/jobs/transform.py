"""Build Silver reviews, small Gold tables and a data quality report from review JSONL alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or

from feedback_lake.errors import MissingColumnsError
from feedback_lake.functions.json_values import has_key
from feedback_lake.jobs import Report
from feedback_lake.operators.frames import as_dict, alias_columns, materialize_summary
from feedback_lake.operators.scratch import frees_its_scratch, materialize
from feedback_lake.plans import gold, quality, reviews
from feedback_lake.plans.reviews import DEFAULT_CATEGORY
from feedback_lake.schemas import FACT_REVIEW, REVIEW_RECORD
from feedback_lake.session import run_concurrently
from feedback_lake.sources.jsonl import parse_reviews, filter_well_formed
from feedback_lake.sources.lines import read_lines
from feedback_lake.sources.sinks import (
    partition_path,
    read_parquet,
    write_csv_report,
    write_parquet,
)
from feedback_lake.sources.storage import Location


def silver_path(data_root: str) -> str:
    """Return the path of this job's Silver fact table."""
    return f"{data_root}/silver/reviews"


def model_features_path(data_root: str) -> str:
    """Return the path of the feature table for the five-class baseline."""
    return f"{data_root}/gold/model_features"


@frees_its_scratch
def transform_reviews(
    spark: SparkSession,
    input_path: str,
    data_root: str,
    category: str = DEFAULT_CATEGORY,
) -> Report:
    """Transform review JSONL into Silver and small Gold tables, and report on data quality.

    Titles and bodies are first normalized to Unicode NFKC. No product metadata is needed. Other
    categories in Silver are preserved, while the Gold tables cover only `category`.
    """
    parsed = reviews.with_nfkc_text(parse_reviews(read_lines(spark, input_path)))
    key_flags = alias_columns(
        **{f"has_{key}": has_key("record", key) for key in REVIEW_RECORD.names}
    )
    records = materialize(
        parsed.select("*", *key_flags).drop("record", "line", "file_name")
    )

    key_presence_aggs = [
        bool_or(f"has_{key}").alias(key) for key in REVIEW_RECORD.names
    ]
    input_stats = as_dict(
        records.agg(*quality.input_quality_metrics(), *key_presence_aggs)
    )
    missing_columns = [key for key in REVIEW_RECORD.names if not input_stats.pop(key)]
    if missing_columns and input_stats["input_rows"]:
        raise MissingColumnsError(missing_columns)

    facts = reviews.fact_review(filter_well_formed(records), category)
    category_path = (
        f"{silver_path(data_root)}/{partition_path(['category'], [category])}"
    )
    sort_by = ["review_ts", "review_id"]
    write_parquet(
        facts.drop("category"),
        category_path,
        ["review_year"],
        sort_by,
        mode="overwrite",
    )
    facts = reviews.filter_category(
        read_parquet(spark, silver_path(data_root), FACT_REVIEW), category
    )

    gold_root = f"{data_root}/gold"
    features = gold.model_features(facts)
    rating_counts = gold.rating_counts(facts)
    profile, *_ = run_concurrently(
        spark,
        lambda: as_dict(quality.fact_profile(facts)),
        lambda: export_monthly_summary(facts, gold_root),
        lambda: write_parquet(
            features, model_features_path(data_root), mode="overwrite"
        ),
        lambda: write_csv_report(
            rating_counts, f"{gold_root}/rating_counts_csv", ["rating"]
        ),
    )
    duplicate_count = (
        input_stats["valid_rows_before_deduplication"] - profile["output_rows"]
    )
    report = {**input_stats, "duplicate_rows_removed": duplicate_count, **profile}
    Location(spark, f"{gold_root}/data_quality.json").write_json(report)
    return report


def export_monthly_summary(facts: DataFrame, gold_root: str) -> DataFrame:
    """Write the summary by month and rating as Parquet and CSV, and return it."""
    summary = materialize_summary(gold.monthly_rating_summary(facts))
    path = f"{gold_root}/monthly_rating_summary"
    run_concurrently(
        facts.sparkSession,
        lambda: write_parquet(summary.coalesce(1), path, mode="overwrite"),
        lambda: write_csv_report(summary, f"{path}_csv", ["review_month", "rating"]),
    )
    return summary
