"""Tests for creating and reconciling the Gold tables."""

import csv

import pytest
from pyspark.sql.functions import col, lit

from feedback_lake.errors import OutputExistsError, ReconciliationError
from feedback_lake.jobs import gold, reports, silver
from feedback_lake.operators.frames import as_dict, from_dicts
from feedback_lake.plans.products import dim_product
from feedback_lake.plans.reviews import fact_review, filter_category
from feedback_lake.schemas import PREDICTIONS
from feedback_lake.sources.predictions import write_predictions
from tests.builders import (
    product,
    raw_products,
    raw_reviews,
    read_text,
    review,
    make_sentiment_reviews,
)


@pytest.fixture(scope="module")
def silver_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("silver"))
    books_df = fact_review(raw_reviews(spark, [review()]), "Books")
    facts_df = fact_review(raw_reviews(spark, make_sentiment_reviews(150))).union(
        books_df
    )
    products_df = dim_product(
        raw_products(spark, [product(f"P{n}") for n in range(30)])
    )
    silver.write_silver(facts_df, products_df, root)
    return root


def test_gold_is_created_once_from_one_category(spark, silver_root, tmp_path):
    (tmp_path / "agg_rating_monthly").mkdir()
    report = gold.silver_to_gold(spark, silver_root, str(tmp_path), "gold_once")
    assert (report["fact_rows"], report["passed"]) == (150, True)
    assert gold.check_gold(spark, silver_root, str(tmp_path)) == report
    assert spark.table("gold_once.model_training").count() == 150
    assert (
        len({path.parent for path in tmp_path.glob("*/split_name=*/*.snappy.parquet")})
        == 3
    )
    with pytest.raises(OutputExistsError, match="already exists"):
        gold.silver_to_gold(
            spark, silver_root, str(tmp_path / "elsewhere"), "gold_once"
        )


def test_no_tables_are_written_if_any_output_directory_is_not_empty(
    spark, silver_root, tmp_path
):
    (tmp_path / "model_training").mkdir()
    (tmp_path / "model_training" / "precious").write_text("kept")
    with pytest.raises(OutputExistsError, match="not empty"):
        gold.silver_to_gold(spark, silver_root, str(tmp_path), "gold_occupied")
    assert [path.name for path in tmp_path.rglob("*")] == ["model_training", "precious"]


def test_reconciliation_reports_all_failed_checks(spark, silver_root):
    facts_df, products_df = silver.read_silver(spark, silver_root)
    facts_df = filter_category(facts_df, "Electronics")
    tables = gold.build_gold_tables(facts_df, products_df.filter("parent_asin <> 'P0'"))
    training_df = tables[gold.MODEL_TRAINING]
    overrides = {"split_name": lit("test"), "low_rating": 1 - col("low_rating")}
    invalid_df = (
        training_df.filter("split_name = 'train'")
        .orderBy("review_id")
        .limit(1)
        .withColumns(overrides)
    )
    tables[gold.MODEL_TRAINING] = training_df.union(
        invalid_df.withColumn("review_text", lit(""))
    )

    reconciliation_df = gold.reconcile(facts_df, tables)
    assert not as_dict(reconciliation_df)["passed"]
    with pytest.raises(ReconciliationError) as exc_info:
        gold.require_reconciled(reconciliation_df)
    matched_count = facts_df.filter("parent_asin <> 'P0'").count()
    assert str(exc_info.value).split(": ")[1].split("; ") == [
        f"product_aggregate_review_rows is {matched_count}, expected = 150",
        "training_rows is 151, expected = 150",
        "missing_training_fields is 1, expected = 0",
        "invalid_low_rating_labels is 1, expected = 0",
        "users_in_multiple_splits is 1, expected = 0",
    ]


def test_analysis_and_risk_are_exported_from_stored_tables(
    spark, silver_root, tmp_path
):
    assert (
        reports.export_analysis(spark, silver_root, str(tmp_path))["review_count"]
        == 150
    )
    trend = list(
        csv.DictReader(read_text(tmp_path / "monthly_trend_csv", "*.csv").splitlines())
    )
    assert sum(int(month["review_count"]) for month in trend) == 150
    assert "\nP0,Hub,Cables,9.5," in read_text(
        tmp_path / "product_summary_csv", "*.csv"
    )

    prediction = {
        "actual_low_rating": 1,
        "predicted_low_rating": 0,
        "probability_low_rating": 0.25,
    }
    rows = [{"parent_asin": key, **prediction} for key in ("P1", "P1", "P1", "P2")]
    write_predictions(
        from_dicts(spark, rows, PREDICTIONS), str(tmp_path / "predictions")
    )
    reports.export_product_risk(
        spark, str(tmp_path / "predictions"), silver_root, str(tmp_path)
    )
    csv_lines = read_text(tmp_path / "riskiest_products_csv", "*.csv").splitlines()
    assert csv_lines[1:] == ["P1,Hub,Cables,3,0,0.0,0.25,1"]
