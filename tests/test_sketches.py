"""Verify that approximate queries stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedback_lake.queries import sketches
from tests import brute_force
from tests.builders import read_rows, write_tables
from tests.comparison import collect_rows


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def facts(data):
    return brute_force.facts(read_rows(data, "raw_reviews"))


def test_approx_distinct_counts_are_within_tolerance(spark, data, facts):
    periods = defaultdict(list)
    for fact in facts:
        for period in (f"{fact['review_ts']:%Y-%m}", f"{fact['review_ts']:%Y}", "all"):
            periods[period].append(fact)
    result = collect_rows(sketches.approx_reviewer_reach(spark, data), "period_name")
    assert [row["period_name"] for row in result] == sorted(periods)
    for period, *estimates in (row.values() for row in result):
        exact = [
            len({fact[key] for fact in periods[period]})
            for key in ("user_id", "parent_asin")
        ]
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_text_length_quantiles_are_within_tolerance(spark, data, facts):
    groups = defaultdict(list)
    for fact in facts:
        groups[fact["review_year"], fact["rating"]].append(fact["text_length"])
    result = collect_rows(sketches.approx_text_length_quantiles(spark, data))
    assert len(result) == len(groups)
    for year, rating, count, min_length, *estimates, max_length in (
        row.values() for row in result
    ):
        lengths = sorted(groups[year, rating])
        assert (count, min_length, max_length) == (
            len(lengths),
            lengths[0],
            lengths[-1],
        )
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((q - 0.005) * count), 1)
            max_rank = math.ceil((q + 0.005) * count)
            assert estimate in lengths[min_rank - 1 : max_rank]


def test_approx_frequent_terms_are_within_tolerance(spark, data, facts):
    exact = Counter()
    for fact in facts:
        if fact["rating"] <= 2:
            exact.update(brute_force.terms(fact["review_text"]))
    total = exact.total()
    result = collect_rows(sketches.approx_frequent_terms(spark, data))
    assert {row["term"] for row in result} >= {
        t for t, n in exact.items() if n >= total / 1000
    }
    for term, estimate, reported_total in (row.values() for row in result):
        assert reported_total == total
        assert exact[term] >= total / 2000 >= abs(estimate - exact[term])


def assert_bounds_contain_exact_auc(spark, data):
    runs = brute_force.valid_scores_by_run(read_rows(data, "past_validation_scores"))
    result = collect_rows(sketches.approx_roc_auc(spark, data), "job_name")
    assert [row["job_name"] for row in result] == sorted(runs)
    for job, positives, negatives, estimate, lower, upper in (
        row.values() for row in result
    ):
        labels, scores = runs[job]
        assert (positives, negatives) == (labels.sum(), len(labels) - labels.sum())
        exact = brute_force.roc_area(labels, scores)
        if exact is None:
            assert (estimate, lower, upper) == (None, None, None)
        else:
            assert (
                0 <= lower <= min(exact, estimate) <= max(exact, estimate) <= upper <= 1
            )
            assert upper - lower <= 0.01 and abs(estimate - exact) <= 0.005


def test_roc_auc_bounds_contain_exact_value(spark, data):
    assert_bounds_contain_exact_auc(spark, data)


@pytest.mark.usefixtures("without_broadcasts")
def test_roc_auc_bounds_hold_for_clustered_and_tied_scores(spark, tmp_path):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=3000)
    signal = (labels * 0.3 + rng.random(3000)) / 1.3
    distributions = {
        "crowded": 0.5 + signal * 1e-12,
        "near zero": signal**200,
        "two values": signal.round(),
        "constant": np.full(3000, 0.3),
        "signed zero": np.where(labels, -0.0, 0.0),
    }
    rows = [
        {
            "review_id": str(n),
            "job_name": job,
            "actual_low_rating": y,
            "probability_low_rating": p,
        }
        for job, scores in distributions.items()
        for n, (y, p) in enumerate(zip(labels, scores))
    ]
    assert_bounds_contain_exact_auc(
        spark, write_tables(tmp_path, past_validation_scores=rows)
    )
