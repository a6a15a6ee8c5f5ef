"""Test that temperature mixing reaches its target and fills each source's token quota."""

import math
from collections import Counter

import pytest

from feedback_lake.llm import mixing
from feedback_lake.llm.mixing import BudgetError, MixTarget, temperature_mix
from tests.comparison import collect_rows
from tests.llm.documents import document, make_documents_df

SOURCE_SIZES = {"hot": 600, "middling": 150, None: 40, "": 10}
ROWS = [
    document(doc_id, "word " * (doc_id % 19), source=source)
    for doc_id, source in enumerate(Counter(SOURCE_SIZES).elements())
]
SOURCE_TOKENS = {
    name: sum(r["doc_id"] % 19 + 1 for r in ROWS if r["source"] == name)
    for name in SOURCE_SIZES
}
TOKEN_BUDGET = sum(SOURCE_TOKENS.values())


def expected_weights(exponent):
    total = sum(tokens**exponent for tokens in SOURCE_TOKENS.values())
    return {
        source: tokens**exponent / total for source, tokens in SOURCE_TOKENS.items()
    }


def run_temperature_mix(spark, partitions=3, **target):
    return temperature_mix(
        make_documents_df(spark, ROWS, partitions),
        MixTarget(block_tokens=200, **target),
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_weights_and_samples_match_target_entropy(spark):
    mix = run_temperature_mix(spark, entropy=0.9, max_epochs=100)
    weights = expected_weights(mix.exponent)
    assert -sum(w * math.log(w, 4) for w in weights.values()) == pytest.approx(
        0.9, abs=1e-6
    )
    assert {
        row["source"]: row["weight"] for row in collect_rows(mix.sources)
    } == pytest.approx(weights)
    samples = collect_rows(mix.draws, "source_offset")
    for source, weight in weights.items():
        source_samples = [
            sample for sample in samples if sample["document"]["source"] == source
        ]
        end_offsets = [
            sample["source_offset"] + sample["n_tokens"] for sample in source_samples
        ]
        assert [sample["source_offset"] for sample in source_samples] == [
            0,
            *end_offsets[:-1],
        ]
        assert abs(end_offsets[-1] - weight * TOKEN_BUDGET) <= 10
        doc_counts = Counter(sample["document"]["doc_id"] for sample in source_samples)
        distinct_counts = {
            doc_counts[row["doc_id"]] for row in ROWS if row["source"] == source
        }
        assert max(distinct_counts) - min(distinct_counts) <= 1


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    weight = expected_weights(
        run_temperature_mix(spark, entropy=1.0, max_epochs=3).exponent
    )[""]
    assert 3 - 1e-5 < weight * TOKEN_BUDGET / SOURCE_TOKENS[""] <= 3


def test_corpus_already_meeting_target_is_unchanged(spark):
    mix = run_temperature_mix(spark, entropy=0.2)
    assert mix.exponent == 1
    assert collect_rows(mix.draws.select("document.*"), "doc_id") == ROWS


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_samples(**options):
        samples_df = run_temperature_mix(spark, budget=2000, **options).draws
        return collect_rows(samples_df, "progress", "document.source", "source_offset")

    baseline = collect_samples(partitions=1)
    assert baseline == collect_samples(partitions=5) != collect_samples(seed=1)
    assert abs(sum(sample["n_tokens"] for sample in baseline) - 2000) <= 40


@pytest.mark.usefixtures("without_broadcasts")
def test_heavily_duplicated_rows_are_spread_across_blocks_without_loss(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_COPIES_PER_RUN", 100)
    duplicate_row = document(None, "word " * 9, source="hot")
    rows = ROWS + [duplicate_row] * 301 + [duplicate_row | {"lang": "other"}] * 100
    target = MixTarget(entropy=0, block_tokens=200)
    samples = collect_rows(
        temperature_mix(make_documents_df(spark, rows, 3), target).draws,
        "source_offset",
    )
    row_counts = Counter(frozenset(sample["document"].items()) for sample in samples)
    assert row_counts == Counter(frozenset(row.items()) for row in rows)
    hot_samples = [
        sample for sample in samples if sample["document"]["source"] == "hot"
    ]
    end_offsets = [
        sample["source_offset"] + sample["n_tokens"] for sample in hot_samples
    ]
    assert [sample["source_offset"] for sample in hot_samples] == [0, *end_offsets[:-1]]
    assert max(Counter(sample["block"] for sample in hot_samples).values()) < 50


def test_budget_exceeding_max_epochs_raises(spark):
    with pytest.raises(BudgetError):
        run_temperature_mix(spark, budget=2 * TOKEN_BUDGET + 1, max_epochs=2)
