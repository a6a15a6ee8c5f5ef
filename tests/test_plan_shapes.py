"""Tests for the physical plan properties that determine whether queries scale to large data."""

import re
from itertools import pairwise

import pytest

from feedback_lake.queries import (
    bronze,
    evaluation,
    gold,
    scoring,
    silver,
    sketches,
    training,
)
from feedback_lake.session import temporary_settings


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query):
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            query(spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan):
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\), ENSURE", plan)
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def test_facts_shuffle_once_after_map_side_deduplication(plan_of):
    plan = plan_of(silver.silver_fact_review)
    assert shuffle_keys(plan) == ["review_id"]
    assert "row_number(), 1, Partial" in plan
    assert "Python" not in plan
    assert re.search(
        r"PushedFilters: \[.*In\(rating.*LessThanOrEqual\(timestamp_ms", plan
    )


def test_reports_prune_unused_columns(plan_of):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: .*", plan_of(gold.product_summary))
    )
    assert "helpful_vote" in read_schemas
    assert not re.search(
        r"\b(asin|ingested_at|verified_purchase|images|description):", read_schemas
    )


def test_term_extraction_and_scoring_add_no_shuffle(plan_of):
    assert shuffle_keys(plan_of(training.review_terms)) == ["review_id"]
    queue_plan = plan_of(scoring.follow_up_queue)
    assert sorted(shuffle_keys(queue_plan)) == [
        "product_key",
        "review_id",
        "store, review_month",
    ]
    assert queue_plan.count("ArrowEvalPython") == 1
    assert "row_number(), 10, Partial" in queue_plan


@pytest.mark.usefixtures("without_broadcasts")
def test_dimension_too_large_to_broadcast_uses_salted_join(plan_of):
    plan = plan_of(gold.category_store_rollup)
    assert "Broadcast" not in plan
    assert shuffle_keys(plan).count("parent_asin, _slice") == 2


def test_rollup_expands_only_preaggregated_rows(plan_of):
    nodes = re.findall(r"- (?:\*\(\d+\) )?(\w+)", plan_of(gold.category_store_rollup))
    steps = [node for node in nodes if node in ("Expand", "HashAggregate", "FileScan")]
    assert [child for node, child in pairwise(steps) if node == "Expand"] == [
        "HashAggregate"
    ] * 2
    assert all(
        branch.count("Expand") <= 1 for branch in " ".join(steps).split("FileScan")
    )


def test_raw_products_are_filtered_before_shuffle(plan_of):
    plan = plan_of(bronze.metadata_subset_validation)
    assert plan.index("hashpartitioning(product_key") < plan.index("LeftSemi")
    assert plan.index("LeftSemi") < plan.index("raw_products")


def test_approximate_distinct_counts_do_not_shuffle_reviews(plan_of):
    assert "review_id" not in plan_of(sketches.approx_reviewer_reach)


@pytest.mark.parametrize(
    "query", [evaluation.threshold_selection, gold.dataset_profile]
)
def test_threshold_sweep_and_dataset_profile_use_no_joins(plan_of, query):
    assert not re.search("Join|Cartesian", plan_of(query))
