"""Test quality rules against a pure-Python reference and on synthetic low-quality text."""

import random
from collections import Counter

import pytest

from feedback_lake.llm.line_cleaning import (
    QualityRules,
    assess_quality,
    clean_documents,
)
from tests.comparison import assert_same_rows, collect_rows, collect_values
from tests.llm.documents import (
    make_documents_df,
    make_documents,
    make_dirty_rows,
    generate_text,
    split_words,
)

BAD_LINES = {
    "navigation": [
        "Home | News | Shop | Contact.",
        "Skip to content",
        "Start › Books › Crime.",
    ],
    "boilerplate": ["This site uses cookies.", "Released under the Example License."],
    "punctuation": [
        "a heading without an end",
        "buy$$$ now### cheap*** deals%%% today.",
    ],
    "noise": ["THIS IS ALL SHOUTED AT YOU.", "buy buy buy buy buy buy now."],
}


def measures(row):
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a b a b ", "\n", "\n", " \n", "\r\n", "#|👍\t", "x.\n1\n"]
    rows = make_dirty_rows() + make_documents(
        "".join(rng.choices(fragments, k=size)) for size in range(300)
    )
    assert_same_rows(
        collect_rows(assess_quality(make_documents_df(spark, rows))),
        map(measures, rows),
    )


def test_each_rule_removes_only_matching_lines(spark):
    head = generate_text(1)
    tail = f"\n\n“Is it so?” she asked.\nAs follows:\n彼は来た。\n{generate_text(2)} and so"
    cases = [(rule, line) for rule, lines in BAD_LINES.items() for line in lines]
    docs_df = make_documents_df(
        spark, make_documents(f"{head}\n{line}{tail}" for _, line in cases)
    )
    for (rule, _), row in zip(cases, collect_rows(assess_quality(docs_df), "doc_id")):
        assert [name for name in BAD_LINES if row[f"n_{name}_lines"]] == [rule]
        assert (row["kept"], row["clean_text"]) == (True, head + tail)
    cleaned = set(collect_values(clean_documents(docs_df), "text", "n_chars"))
    assert cleaned == {(head + tail, len(head + tail))}


def test_line_deduplication_keeps_first_occurrence(spark):
    text = f"Said twice.\n\n{generate_text(1)}\n\nSaid twice."
    (row,) = collect_rows(
        assess_quality(make_documents_df(spark, make_documents([text])))
    )
    assert (row["n_dup_lines"], row["clean_text"]) == (
        1,
        f"Said twice.\n\n{generate_text(1)}\n",
    )


@pytest.mark.parametrize(("excess", "reason"), [(0, None), (1, "lost_too_much")])
def test_rejects_document_when_over_half_of_text_is_removed(spark, excess, reason):
    text = f"{generate_text(1)}\n{'x' * (len(generate_text(1)) - 1 + excess)}"
    (row,) = collect_rows(
        assess_quality(make_documents_df(spark, make_documents([text])))
    )
    assert (row["base_failed"], row["kept"], row["reject_reason"]) == (
        False,
        not excess,
        reason,
    )


def test_word_thresholds_are_inclusive(spark):
    phrase = " ".join(f"p{n}" for n in range(15))
    fillers = [" ".join(f"w{n}" for n in range(count)) for count in (70, 69)]
    texts = [
        generate_text(1, 20),
        generate_text(1, 19),
        *[f"{phrase} {phrase} {filler}." for filler in fillers],
    ]
    reject_reasons = collect_values(
        assess_quality(make_documents_df(spark, make_documents(texts))),
        "doc_id",
        "reject_reason",
    )
    assert [reason for _, reason in reject_reasons] == [
        None,
        "too_short",
        None,
        "repetitive",
    ]


def test_plan_evaluates_rules_once_without_shuffles_or_python_udfs(spark, capsys):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    clean_documents(docs_df, QualityRules(max_notice_chars=4321)).explain()
    plan = capsys.readouterr().out
    assert plan.count("<= 4321") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
