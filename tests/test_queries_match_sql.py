"""Verify that each query with a reference SQL file returns the same rows as that SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from feedback_lake import queries
from feedback_lake.session import temporary_settings
from tests.comparison import assert_matches_sql, collect_rows, run_reference_sql
from tests.conftest import LARGE_TABLE_SETTINGS


def _find_queries_with_sql():
    queries_by_name = {}
    for path in sorted(Path(queries.__file__).parent.glob("*/*.sql")):
        module = importlib.import_module(f"{queries.__name__}.{path.parent.name}")
        if hasattr(module, path.stem):
            queries_by_name[path.stem] = getattr(module, path.stem)
    return queries_by_name


QUERIES = _find_queries_with_sql()

ORDERED_QUERIES = [
    "rating_distribution",
    "monthly_trend",
    "product_summary",
    "product_risk_dashboard",
]

FIXED_ROW_QUERIES = [
    "binary_metrics",
    "bronze_landing_job",
    "bronze_to_silver_job",
    "dataset_profile",
    "fact_integrity",
    "gold_reconciliation",
    "join_coverage",
    "lake_refresh_job",
    "metadata_subset_manifest",
    "metadata_subset_validation",
    "predictions_reconciliation",
    "product_integrity",
    "sample_bias_report",
    "silver_catalog_job",
    "silver_category_publish_job",
    "star_class_report",
    "training_input_checks",
    "training_set_versions",
]

CASES = [
    *[(name, tables) for tables in ("sample", "odd") for name in QUERIES],
    *[(name, "empty") for name in FIXED_ROW_QUERIES],
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir, empty_dir):
    """Run the selected comparisons in a thread pool, since they mostly wait on small Spark jobs."""
    input_dirs = {"sample": data_dir, "odd": odd_dir, "empty": empty_dir}

    def compare(name, tables):
        session = spark.newSession()
        input_dir = input_dirs[tables]
        with temporary_settings(
            session, LARGE_TABLE_SETTINGS if tables == "odd" else {}
        ):
            assert_matches_sql(QUERIES[name](session, input_dir), name, input_dir)

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            item.callspec.id: pool.submit(compare, **item.callspec.params)
            for item in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_row_order_matches_reference_sql(spark, small_dir, name):
    expected = run_reference_sql(name, small_dir)
    key = expected.column_names[0]
    result = collect_rows(QUERIES[name](spark, small_dir))
    assert [row[key] for row in result] == expected[key].to_pylist()
