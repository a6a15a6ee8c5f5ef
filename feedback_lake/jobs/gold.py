"""Jobs that create the three Gold tables and reconcile them with Silver."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.errors import ReconciliationError
from feedback_lake.jobs import Report
from feedback_lake.jobs.silver import read_silver
from feedback_lake.operators.frames import as_dict, materialize_summary
from feedback_lake.plans import gold, quality
from feedback_lake.plans.reviews import DEFAULT_CATEGORY, filter_category
from feedback_lake.session import run_concurrently
from feedback_lake.sources.catalog import Namespace
from feedback_lake.sources.storage import Location
from feedback_lake.sources.versions import Lake

RATING_MONTHLY = "agg_rating_monthly"
PRODUCT_MONTHLY = "agg_product_monthly"
MODEL_TRAINING = "model_training"

PARTITIONS = {RATING_MONTHLY: (), PRODUCT_MONTHLY: (), MODEL_TRAINING: ("split_name",)}


def silver_to_gold(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    namespace: str,
    category: str = DEFAULT_CATEGORY,
) -> Report:
    """Create and register the three Gold tables for one category, then reconcile them.

    The job fails before writing if any table already exists or its directory is not empty.
    """
    facts, products = read_silver(spark, silver_root)
    tables = Namespace(spark, namespace, gold_root)
    reconciliation = create_and_reconcile(
        tables, gold_root, filter_category(facts, category), products
    )
    return require_reconciled(reconciliation)


def build_gold_tables(facts: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Build the Gold DataFrames, keyed by table name."""
    return {
        RATING_MONTHLY: gold.rating_monthly(facts),
        PRODUCT_MONTHLY: gold.product_monthly(facts, products),
        MODEL_TRAINING: gold.model_training(facts),
    }


def create_table(
    tables: Namespace, gold_root: str, name: str, rows: DataFrame
) -> DataFrame:
    """Write and register a new Gold table, then read it back from the catalog."""
    return tables.create(name, rows, f"{gold_root}/{name}", PARTITIONS[name])


def create_and_reconcile(
    tables: Namespace, gold_root: str, facts: DataFrame, products: DataFrame
) -> DataFrame:
    """Create all three tables from a single Silver snapshot and reconcile them against it.

    The metrics and any violated invariants are also written to `reconciliation.json`.
    """
    gold_dfs = build_gold_tables(facts, products)
    for name in gold_dfs:
        tables.require_unused(name, f"{gold_root}/{name}")
    tasks = [
        partial(create_table, tables, gold_root, *table) for table in gold_dfs.items()
    ]
    reconciliation = reconcile(
        facts, dict(zip(gold_dfs, run_concurrently(tables.spark, *tasks)))
    )
    report = as_dict(reconciliation) | {
        "broken_invariants": _describe_violations(reconciliation)
    }
    Location(tables.spark, f"{gold_root}/reconciliation.json").write_json(report)
    return reconciliation


def check_gold(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    category: str = DEFAULT_CATEGORY,
) -> Report:
    """Reconcile existing Gold tables with Silver without modifying either."""
    facts, products = read_silver(spark, silver_root)
    schemas = {
        name: df.schema for name, df in build_gold_tables(facts, products).items()
    }
    gold_dfs = dict(zip(schemas, Lake(spark, gold_root).read(schemas)))
    return require_reconciled(reconcile(filter_category(facts, category), gold_dfs))


def reconcile(facts: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the single-row reconciliation summary for the stored Gold tables."""
    gold_dfs = [
        stored[name] for name in (RATING_MONTHLY, PRODUCT_MONTHLY, MODEL_TRAINING)
    ]
    return materialize_summary(quality.gold_reconciliation(facts, *gold_dfs))


def _describe_violations(reconciliation: DataFrame) -> list[str]:
    return [
        f"{check.invariant} is {check.actual}, expected {check.relation} {check.expected}"
        for check in quality.gold_invariants(reconciliation)
        .filter("NOT passed")
        .collect()
    ]


def require_reconciled(reconciliation: DataFrame) -> Report:
    """Return the metrics, or raise with each violated invariant's expected and actual values."""
    report = as_dict(reconciliation)
    if not report["passed"]:
        violations = "; ".join(_describe_violations(reconciliation))
        raise ReconciliationError(f"Gold does not reconcile with Silver: {violations}")
    return report
