"""Test decontamination on injected benchmark items and against a reference alignment."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedback_lake.llm import key_filter
from feedback_lake.llm.alignment import align
from feedback_lake.llm.decontamination import OverlapRules, find_contamination
from feedback_lake.operators.frames import from_dicts
from tests.comparison import collect_rows, collect_values
from tests.llm.documents import make_documents_df, make_documents, generate_text

SEQUENCES = st.lists(st.integers(0, 4), max_size=25)

# Simulate a huge corpus with a small vocabulary, where no n-gram counts as rare on its own.
NO_SHARED_SEED_RULES = OverlapRules(max_chance=0)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, item_word in enumerate(item):
        for column, passage_word in enumerate(passage):
            diagonal_score = scores[row, column] + (
                2 if item_word == passage_word else -1
            )
            gap_score = max(scores[row, column + 1], scores[row + 1, column]) - 1
            scores[row + 1, column + 1] = max(0, diagonal_score, gap_score)
    return scores.max()


@settings(max_examples=300, deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_full_matrix_reference(item, passage):
    best = align(np.array(item), np.array(passage))
    assert (best.points if best else 0) == reference_alignment_score(item, passage)
    assert (
        not best
        or reference_alignment_score(item, passage[best.start : best.end])
        == best.points
    )


def benchmark(spark, items):
    rows = [{"item_id": f"q{index}", "text": text} for index, text in enumerate(items)]
    return from_dicts(spark, rows, "item_id string, text string")


def test_detects_edited_copies_and_ignores_chance_overlaps(spark):
    item = generate_text("item", 40)
    long_item = generate_text("long item", 400)
    cjk_item = "今天的天气非常好我们去公园散步"
    words = item.split()
    copies = [
        item,
        item.upper().replace(" ", " — "),
        " ".join("changed" if n % 4 == 3 else word for n, word in enumerate(words)),
        " ".join(
            f"{word} indeed" if n % 5 == 0 else word
            for n, word in enumerate(words)
            if n % 9
        ),
        " ".join(words[25:] + words[:25]),
        " ".join(long_item.split()[200:225]),
        f"他说{cjk_item}吧",
    ]
    negatives = [
        " ".join(words[:12]),
        " ".join(reversed(words)),
        " ".join(long_item.split()[:20]),
    ]
    snippets = [*copies, *negatives, *[""] * 30]
    texts = [
        f"{generate_text(n, 5000)} {snippet} {generate_text(-n)}"
        for n, snippet in enumerate(snippets)
    ]
    benchmark_df = benchmark(spark, [item, long_item, cjk_item])
    matches = collect_rows(
        find_contamination(
            make_documents_df(spark, make_documents(texts)), benchmark_df
        ),
        "doc_id",
    )
    assert [row["doc_id"] for row in matches] == list(range(len(copies)))
    assert [row["item_id"] for row in matches] == ["q0"] * 5 + ["q1", "q2"]
    assert [matches[0][name] for name in ("score", "start_word", "end_word")] == [
        1.0,
        5000,
        5040,
    ]
    assert 0.5 < matches[2]["score"] < 0.7


@pytest.mark.usefixtures("without_broadcasts")
def test_common_seeds_and_saturated_filter_do_not_affect_matches(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_SLOTS", 1)
    item = generate_text("leaked everywhere", 30)
    docs_df = make_documents_df(
        spark, make_documents([item] * 200 + [generate_text(n) for n in range(100)])
    )
    matches_df = find_contamination(
        docs_df, benchmark(spark, [item]), NO_SHARED_SEED_RULES
    )
    assert collect_values(matches_df, "doc_id") == list(range(200))


def test_detects_all_long_excerpts_without_rare_words(spark):
    common_words = generate_text("plain", 60).split()
    rare_words = [f"rare{n}" for n in range(100)]
    excerpts = [common_words[start : start + 25] for start in range(36)]
    unrelated = [rare_words[::-1], *[common_words[::-1]] * 20]
    docs_df = make_documents_df(
        spark, make_documents(" ".join(words) for words in excerpts + unrelated)
    )
    matches_df = find_contamination(
        docs_df,
        benchmark(spark, [" ".join(common_words + rare_words)]),
        NO_SHARED_SEED_RULES,
    )
    assert collect_values(matches_df, "doc_id") == list(range(len(excerpts)))


def test_shared_instructions_are_not_used_as_seeds(spark):
    instructions = generate_text("instructions", 30)
    questions = [[f"word{n}of{item}" for n in range(80)] for item in range(20)]
    texts = [instructions, *[" ".join(reversed(words)) for words in questions]]
    benchmark_df = benchmark(
        spark, [" ".join([instructions, *words]) for words in questions]
    )
    assert find_contamination(
        make_documents_df(spark, make_documents(texts)), benchmark_df
    ).isEmpty()


def test_empty_benchmark_returns_no_matches(spark):
    assert find_contamination(
        make_documents_df(spark, make_documents([generate_text(1)])),
        benchmark(spark, []),
    ).isEmpty()
