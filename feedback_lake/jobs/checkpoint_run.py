"""End-to-end smoke test on a head sample of the source."""

from pyspark.sql import SparkSession

from feedback_lake.jobs import Report, samples, training, transform
from feedback_lake.jobs.reports import export_rating_distribution
from feedback_lake.operators.frames import as_dict, materialize_summary
from feedback_lake.plans import quality, sampling
from feedback_lake.schemas import FACT_REVIEW
from feedback_lake.session import run_concurrently
from feedback_lake.sources.sinks import read_parquet, write_csv_report
from feedback_lake.sources.storage import Location


def checkpoint_run(
    spark: SparkSession,
    source: str,
    data_root: str,
    artifact_root: str,
    byte_budget: int | None = None,
) -> Report:
    """Sample, transform, train the five-class baseline, then export validation reports.

    Each stage reads the previous stage's stored output, and the run stops at the first failure.
    The byte budget defaults to 16 MiB or half the source size, whichever is smaller.
    """
    bronze_path = f"{data_root}/bronze/reviews"
    byte_source = sampling.ByteSource(spark, source)
    if byte_budget is None:
        byte_budget = sampling.resolve_head_bytes(byte_source)
    samples.land_head(byte_source, bronze_path, byte_budget)
    transform.transform_reviews(spark, bronze_path, data_root)
    features_path = transform.model_features_path(data_root)
    training.train_star_rating(spark, features_path, _baseline_path(artifact_root))
    return gather_evidence(spark, data_root, artifact_root)


def _baseline_path(artifact_root: str) -> str:
    return f"{artifact_root}/baseline"


def gather_evidence(spark: SparkSession, data_root: str, artifact_root: str) -> Report:
    """Export Silver integrity and rating distribution reports as CSV and write a run summary."""
    facts = read_parquet(spark, transform.silver_path(data_root), FACT_REVIEW)
    evidence_dir = Location(spark, artifact_root) / "evidence"

    def export_integrity() -> Report:
        integrity_df = materialize_summary(quality.fact_integrity(facts))
        write_csv_report(integrity_df, str(evidence_dir / "fact_integrity_csv"))
        return as_dict(integrity_df)

    integrity, _ = run_concurrently(
        spark,
        export_integrity,
        lambda: export_rating_distribution(facts, str(evidence_dir)),
    )
    model_metrics = (
        Location(spark, _baseline_path(artifact_root)) / "metrics.json"
    ).read_json()
    has_multiple_classes = len(model_metrics["trained_ratings"]) > 1
    integrity_keys = ("distinct_review_ids", "missing_parent_asin", "empty_review_text")
    summary = {
        "silver_rows": integrity["review_rows"],
        **{name: integrity[name] for name in integrity_keys},
        "model_accuracy": model_metrics["accuracy"] if has_multiple_classes else None,
        "model_macro_f1": model_metrics["macro_f1"] if has_multiple_classes else None,
    }
    (evidence_dir / "run_summary.json").write_json(summary)
    return summary
