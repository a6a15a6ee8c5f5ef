"""Tests for the generic operators against pure Python references and on skewed data."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from feedback_lake.operators.components import connected_components
from feedback_lake.operators.frames import from_dicts
from feedback_lake.operators.joins import lookup_join, repeated_lookups
from feedback_lake.operators.running_totals import running_totals
from feedback_lake.operators.scratch import (
    CHECKPOINT_SETTING,
    frees_its_scratch,
    materialize,
)
from feedback_lake.operators.stratified import (
    largest_remainder_quotas,
    stratified_split,
)
from feedback_lake.session import run_concurrently
from feedback_lake.sources.storage import Location
from tests.comparison import collect_rows, collect_values

pytestmark = pytest.mark.usefixtures("without_broadcasts")


def largest_partition_share(df):
    partition_sizes = collect_values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def make_skewed_df(spark):
    return spark.range(6000).selectExpr(
        "id", "IF(id % 3 = 0, nullif(id % 500, 3), 7) AS key"
    )


def test_scratch_tables_use_dedicated_checkpoint_subdirectory(spark):
    df = materialize(spark.range(3))
    assert collect_values(df, "id") == [0, 1, 2]
    scratch_prefix = f"{spark.conf.get(CHECKPOINT_SETTING)}/feedback-lake-"
    assert all(scratch_prefix in path for path in df.inputFiles())


def test_completed_job_cleans_up_only_its_own_scratch_tables(spark):
    @frees_its_scratch
    def run_job(session):
        (df,) = run_concurrently(session, lambda: materialize(session.range(3)))
        return df.inputFiles()

    existing_df = materialize(spark.range(3))
    files = run_job(spark)
    assert files and not any(Location(spark, path).exists() for path in files)
    assert existing_df.count() == 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = make_skewed_df(spark)
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS value")
    expected_df = df.join(lookup_df, "key", how)
    joined_df = lookup_join(df, lookup_df, ["key"], how, spread_by="id")
    assert collect_rows(joined_df, "id") == collect_rows(expected_df, "id")


def test_hot_key_is_distributed_across_partitions(spark):
    df = make_skewed_df(spark)
    lookup_df = spark.range(500).toDF("key")
    assert largest_partition_share(df.join(lookup_df, "key")) > 0.66
    assert (
        largest_partition_share(lookup_join(df, lookup_df, ["key"], spread_by="id"))
        < 0.4
    )
    with repeated_lookups(df, "key", spread_by="id") as join:
        assert largest_partition_share(join(lookup_df)) < 0.4


def test_running_totals_restart_per_group(spark):
    rng = random.Random(0)
    rows = [
        {
            "team": rng.choice(["big"] * 8 + [None, ""]),
            "place": place,
            "amount": rng.randint(-3, 9),
        }
        for place in rng.sample(range(10**6), 2000)
    ]
    df = from_dicts(spark, rows, "team string, place bigint, amount bigint")
    sum_columns = {"so_far": "amount", "rank": lit(1)}
    totals_df = running_totals(df, [desc("place")], sum_columns, ["team"])
    result = collect_rows(totals_df, "rank")
    for team in ("big", None, ""):
        team_rows = sorted(
            (row for row in rows if row["team"] == team), key=lambda r: -r["place"]
        )
        sums = list(accumulate(row["amount"] for row in team_rows))
        actual = [
            (r["rank"], r["so_far"], r["so_far_total"])
            for r in result
            if r["team"] == team
        ]
        assert actual == [(rank, value, sums[-1]) for rank, value in enumerate(sums, 1)]


def test_running_totals_distribute_large_group_across_partitions(spark):
    ranked_df = running_totals(spark.range(1_000_000), [desc("id")], {"rank": lit(1)})
    correct_df = ranked_df.filter("id + rank = rank_total")
    assert correct_df.count() == 1_000_000
    assert largest_partition_share(correct_df) < 0.45


def reference_component_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return sorted((node, root) for node, root in roots.items() if node != root)


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(0)
    nodes = [f"n{node_id}" for node_id in rng.sample(range(10**5), 1200)]
    chain = list(zip(nodes[:600], nodes[1:600]))
    star = [(nodes[600], leaf) for leaf in nodes[601:900]]
    random_edges = [tuple(rng.choices(nodes[900:], k=2)) for _ in range(200)]
    edges = [*chain, *star, *random_edges, *chain[:5], ("é", "é"), ("👍", "\uffff")]
    edges_df = from_dicts(
        spark, [{"a": a, "b": b} for a, b in edges], "a string, b string"
    )
    roots_df = connected_components(edges_df, "a", "b", links_per_task)
    assert collect_values(roots_df, "node", "root") == reference_component_roots(edges)


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({1: 3, 2: 3, 3: 3}, {1: 1, 2: 1, 3: 0}),
        ({1: 1, 5: 100}, {1: 0, 5: 21}),
        ({4: 1}, {4: 1}),
        ({}, {}),
    ],
)
def test_remaining_quota_is_allocated_by_largest_remainder(sizes, quotas):
    assert largest_remainder_quotas(sizes, Fraction(1, 5)) == quotas


@pytest.mark.parametrize("rows", [0, 1, 7, 60_001])
def test_stratified_split_is_exact_and_independent_of_row_order(spark, rows):
    df = spark.range(rows).selectExpr(
        "string(id) AS key", "int(least(id % 10, 3)) AS label"
    )

    def collect_test_rows(source_df, seed=42):
        split_df = stratified_split(source_df, "key", "label", Fraction(1, 5), seed)
        return collect_values(split_df.filter("split_name = 'test'"), "label", "key")

    test_rows = collect_test_rows(df)
    quotas = largest_remainder_quotas(
        Counter(min(n % 10, 3) for n in range(rows)), Fraction(1, 5)
    )
    assert Counter(label for label, _ in test_rows) == +Counter(quotas)
    assert (
        collect_test_rows(df.repartition(3).sortWithinPartitions(desc("key")))
        == test_rows
    )
    assert rows < 100 or collect_test_rows(df, seed=43) != test_rows
