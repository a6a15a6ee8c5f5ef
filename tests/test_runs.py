"""Tests for the end-to-end pipelines and the CLI."""

import json

import pytest

from feedback_lake import cli, schemas
from feedback_lake.errors import OutputExistsError, ReconciliationError
from feedback_lake.jobs import checkpoint_run, silver, training
from feedback_lake.jobs.raw_to_risk import LakeRun, require_matching_predictions
from feedback_lake.operators.frames import as_dict, from_dicts
from feedback_lake.queries import training as queries
from feedback_lake.sources.tables import table_path
from tests import brute_force
from tests.builders import product_line, read_rows, read_text, review_line, write_jsonl
from tests.comparison import collect_rows, run_reference_sql


@pytest.fixture(scope="module")
def unbroken_run(spark, data_dir):
    return collect_rows(queries.raw_to_risk_job(spark, data_dir))


def test_dashboard_matches_reference_implementation(data_dir, unbroken_run):
    facts = brute_force.facts(
        brute_force.parse_review_records(read_rows(data_dir, "review_lines"))
    )
    train, test = (
        [f for f in facts if f["split_name"] == name] for name in ("train", "test")
    )
    idf, products = brute_force.vocabulary(train), {}
    model = brute_force.fit_reference_classifier(train, idf)
    for fact, probability in zip(
        test, brute_force.Features(test, idf).probabilities(model)
    ):
        products.setdefault(fact["parent_asin"], []).append(
            (fact["low_rating"], probability)
        )

    eligible_asins = sorted(
        key for key, reviews in products.items() if len(reviews) >= 3
    )
    assert (
        eligible_asins
        and sorted(row["parent_asin"] for row in unbroken_run) == eligible_asins
    )
    for row in unbroken_run:
        labels, probabilities = zip(*products[row["parent_asin"]])
        assert (row["test_review_count"], row["actual_low_rating_count"]) == (
            len(labels),
            sum(labels),
        )
        mean = sum(probabilities) / len(labels)
        assert row["average_low_rating_probability"] == pytest.approx(mean, abs=0.01)
    risk_scores = [row["average_low_rating_probability"] for row in unbroken_run]
    assert risk_scores == sorted(risk_scores, reverse=True)


def stop(*_, **__):
    raise KeyboardInterrupt


def test_restart_skips_completed_stages_and_runs_remaining_stages(
    spark, data_dir, unbroken_run, tmp_path, monkeypatch
):
    paths = [table_path(data_dir, name) for name in ("review_lines", "product_lines")]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("feedback_lake.jobs.gold.require_reconciled", stop)
        LakeRun(spark, str(tmp_path), "weekly-1").dashboard(*paths)

    monkeypatch.setattr(silver, "bronze_to_silver", stop)
    assert (
        collect_rows(LakeRun(spark, str(tmp_path), "weekly-1").dashboard(*paths))
        == unbroken_run
    )
    monkeypatch.setattr(training, "train_low_rating", stop)
    assert (
        collect_rows(LakeRun(spark, str(tmp_path), "weekly-1").dashboard(*paths))
        == unbroken_run
    )
    with pytest.raises(OutputExistsError, match="other inputs"):
        LakeRun(spark, str(tmp_path), "weekly-1").dashboard(*reversed(paths))


def test_failed_validation_returns_empty_dashboard(spark, odd_dir, unbroken_run):
    dashboard = queries.raw_to_risk_job(spark, odd_dir)
    assert dashboard.isEmpty() and dashboard.columns == list(unbroken_run[0])


def test_predictions_must_match_published_confusion_matrix(spark):
    false_negative = {"actual_low_rating": 1, "predicted_low_rating": 0}
    predictions_df = from_dicts(spark, [false_negative], schemas.PREDICTIONS)
    published = {
        "true_negative": 0,
        "false_positive": 0,
        "false_negative": 0,
        "true_positive": 1,
    }
    with pytest.raises(ReconciliationError):
        require_matching_predictions(predictions_df, published)


def test_checkpoint_run_reports_head_sample_metrics(spark, data_dir):
    sample = run_reference_sql("head_sample_job", data_dir).to_pylist()
    records = brute_force.parse_review_records(
        {**line, "file_name": "a.jsonl"} for line in sample
    )
    fact_count = len(brute_force.facts(records, nfkc=True))
    *counts, accuracy, macro_f1 = as_dict(
        queries.checkpoint_run_job(spark, data_dir)
    ).values()
    assert counts == [fact_count, fact_count, 0, 0]
    assert 0.2 < macro_f1 <= accuracy <= 1


@pytest.mark.parametrize(
    ("ratings", "has_metrics"), [([5] * 6, False), ([1, 5] * 3, True)]
)
def test_checkpoint_run_handles_reviews_without_tokens(
    spark, tmp_path, ratings, has_metrics
):
    lines = [
        review_line(rating=rating, title="!", text="", timestamp_ms=index)
        for index, rating in enumerate(ratings)
    ]
    source = write_jsonl(tmp_path / "in" / "a.jsonl", lines)
    summary = checkpoint_run.checkpoint_run(
        spark, source, str(tmp_path), str(tmp_path), 10**6
    )
    assert summary["silver_rows"] == 6
    assert (summary["model_accuracy"] is not None) == has_metrics
    evidence_dir = tmp_path / "evidence"
    assert json.loads((evidence_dir / "run_summary.json").read_text()) == summary
    assert read_text(evidence_dir, "rating_distribution_csv/*.csv").startswith(
        "rating,review_count"
    )
    assert "\n6,6,0,0,0,0,0,0," in read_text(
        evidence_dir / "fact_integrity_csv", "*.csv"
    )


@pytest.mark.usefixtures("spark")
def test_cli_prints_report_on_success_and_error_on_failure(tmp_path, capsys):
    reviews = write_jsonl(tmp_path / "reviews" / "a.jsonl", [review_line()])
    metadata = write_jsonl(tmp_path / "products" / "a.jsonl", [product_line("OTHER")])
    sample_args = [
        "head-sample",
        "--source",
        reviews,
        "--output",
        str(tmp_path / "sample"),
    ]
    assert cli.main([*sample_args, "--byte-budget", "999", "--strict"]) == 0
    assert json.loads(capsys.readouterr().out)["saved_rows"] == 1

    path_args = [
        "--reviews-path",
        str(tmp_path / "sample"),
        "--metadata-path",
        metadata,
    ]
    assert (
        cli.main(
            ["bronze-to-silver", *path_args, "--silver-root", str(tmp_path / "silver")]
        )
        == 1
    )
    assert "1 reviews have no product" in capsys.readouterr().err
