"""Resumable end-to-end pipeline: landed JSONL, Silver, Gold, model training, risk dashboard."""

import hashlib
import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.errors import OutputExistsError, ReconciliationError
from feedback_lake.jobs import Report, gold, silver, training
from feedback_lake.operators.frames import as_dict
from feedback_lake.plans import metrics, risk
from feedback_lake.plans.reviews import DEFAULT_CATEGORY, filter_category
from feedback_lake.session import run_concurrently
from feedback_lake.sources.catalog import Namespace
from feedback_lake.sources.predictions import predictions_path, register_predictions
from feedback_lake.sources.sinks import read_parquet, write_parquet
from feedback_lake.sources.storage import Location


def raw_to_risk(
    spark: SparkSession,
    reviews_path: str,
    metadata_path: str,
    lake_root: str,
    job_name: str,
    category: str = DEFAULT_CATEGORY,
) -> Report:
    """Run every stage from landed JSONL to the product-risk dashboard.

    Rerunning with the same job name skips completed stages and runs the rest.
    """
    run = LakeRun(spark, lake_root, job_name)
    run.dashboard(reviews_path, metadata_path, category)
    return {"namespace": run.namespace, **run.reports}


class LakeRun:
    """A named pipeline run, isolated from other runs by its own directory and namespace."""

    def __init__(
        self,
        spark: SparkSession,
        lake_root: str,
        job_name: str,
        namespace: str | None = None,
    ):
        self.spark = spark
        self.lake_root = lake_root
        self.job_name = job_name
        self.root = Location(spark, lake_root) / job_name
        path_hash = hashlib.sha256(self.root.uri().encode()).hexdigest()[:8]
        self.namespace = namespace or re.sub(
            r"[^a-z0-9]+", "_", f"{job_name}_{path_hash}".lower()
        )
        self.reports: dict[str, Report] = {}

    def dashboard(
        self, reviews_path: str, metadata_path: str, category: str = DEFAULT_CATEGORY
    ) -> DataFrame:
        """Run all remaining stages and return the dashboard rows."""
        inputs = {
            "reviews_path": reviews_path,
            "metadata_path": metadata_path,
            "category": category,
        }
        silver_root = str(self.root / "silver")
        build_silver = partial(
            silver.bronze_to_silver, self.spark, silver_root=silver_root, **inputs
        )
        if (
            self._once("silver", lambda: {"inputs": inputs, **build_silver()})["inputs"]
            != inputs
        ):
            raise OutputExistsError(
                f"job {self.job_name} was started with other inputs"
            )
        silver.register_silver(self.spark, silver_root, self.namespace)
        namespace = Namespace(self.spark, self.namespace, silver_root)
        products_df = namespace.table(silver.PRODUCTS)

        self._gold(
            namespace,
            filter_category(namespace.table(silver.FACTS), category),
            products_df,
        )
        predictions = self._predictions(namespace)

        dashboard_df = risk.risk_dashboard(predictions, products_df)
        path = str(self.root / "product_risk")

        def write_dashboard() -> Report:
            write_parquet(dashboard_df, path, mode="overwrite")
            return {"path": path}

        self._once("dashboard", write_dashboard)
        return namespace.register("product_risk", path, dashboard_df.schema).orderBy(
            *risk.risk_sort_order()
        )

    def _once(self, stage: str, run_stage: Callable[[], Report]) -> Report:
        """Run a stage unless its report exists. The report is written last to mark completion."""
        marker = self.root / "_stages" / f"{stage}.json"
        if not marker.exists():
            marker.commit_json(run_stage())
        self.reports[stage] = marker.read_json()
        return self.reports[stage]

    def _gold(
        self, namespace: Namespace, facts_df: DataFrame, products_df: DataFrame
    ) -> None:
        gold_dfs = gold.build_gold_tables(facts_df, products_df)
        paths = {name: str(self.root / "gold" / name) for name in gold_dfs}

        def write_table(name: str) -> DataFrame:
            write_parquet(
                gold_dfs[name], paths[name], gold.PARTITIONS[name], mode="overwrite"
            )
            return read_parquet(self.spark, paths[name], gold_dfs[name].schema)

        def write_and_reconcile() -> Report:
            written_dfs = run_concurrently(
                self.spark, *[partial(write_table, name) for name in gold_dfs]
            )
            return gold.require_reconciled(
                gold.reconcile(facts_df, dict(zip(gold_dfs, written_dfs)))
            )

        self._once("gold", write_and_reconcile)
        for name, path in paths.items():
            namespace.register(name, path, gold_dfs[name].schema, gold.PARTITIONS[name])

    def _predictions(self, namespace: Namespace) -> DataFrame:
        split_paths = training.split_paths(
            str(self.root / "gold" / gold.MODEL_TRAINING)
        )
        output_args = str(self.root / "model"), self.lake_root, self.job_name
        training_report = self._once(
            "training",
            partial(training.train_low_rating, self.spark, *split_paths, *output_args),
        )
        predictions = register_predictions(
            namespace, predictions_path(self.lake_root, self.job_name)
        )
        self._once(
            "predictions",
            partial(require_matching_predictions, predictions, training_report),
        )
        return predictions


def require_matching_predictions(
    predictions: DataFrame, training_report: Report
) -> Report:
    """Recount the stored predictions and raise unless they match the published confusion matrix."""
    actual = as_dict(metrics.prediction_reconciliation(predictions))
    expected = {cell: training_report[cell] for cell in metrics.CONFUSION_CELLS}
    if not actual["reconciled"] or any(
        actual[cell] != expected[cell] for cell in expected
    ):
        raise ReconciliationError(
            f"the predictions give {actual}, the metrics say {expected}"
        )
    return actual
