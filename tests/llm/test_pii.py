"""Test PII detection. All names, addresses and numbers here are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedback_lake.llm.pii import estimate_labeler_accuracies, detect_pii
from feedback_lake.llm.pii_labelers import RULE_KINDS, generate_candidates, rule_spans
from feedback_lake.llm.spans import summarize
from tests.comparison import collect_rows
from tests.llm.documents import make_documents_df, make_documents, generate_text

PIECES = [*"a_@.0- (👍", "b.c", "1.2", "255", "256", "4111 1111", "+4"]


def is_luhn_valid(digits):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(digits[::-2]) + sum(doubled[digit] for digit in digits[-2::-2])
    ) % 10 == 0


def reference_rule_matches(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], [int(digit) for digit in re.findall("[0-9]", match[0])])
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=40).map("".join))
def test_linear_time_rules_match_reference_regexes(text):
    assert [span[:3] for span in rule_spans(text)] == reference_rule_matches(text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "a@", "+1", "Ab ", "a:"])
def test_repetitive_input_does_not_cause_catastrophic_backtracking(unit):
    text = unit * 100_000 + " @ (at) "
    assert len(rule_spans(text)) + len(list(generate_candidates(text))) <= 50_000


def test_summary_counts_and_digest_cover_rule_spans_by_kind(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(PIECES, k=80)) for _ in range(200)]
    texts.append(
        "👍 +1 (555) 010-0199, 4111 1111 1111 1111, 192.0.2.1, a@b.c_d@example.org"
    )
    findings_df = detect_pii(make_documents_df(spark, make_documents(texts))).findings
    rows = collect_rows(summarize(findings_df, RULE_KINDS), "doc_id")
    for text, row in zip(texts, rows):
        expected = [":".join(map(str, span)) for span in reference_rule_matches(text)]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span in expected
        ] == expected
    assert [rows[-1][f"n_{kind}"] for kind in RULE_KINDS] == [2, 1, 1, 1]


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_labeler_accuracies(patterns, counts) == pytest.approx(
        accuracies, abs=0.02
    )


def test_classifier_detects_pii_missed_by_rules_without_false_positives(spark):
    positives = [
        ("phone", "Please call {} today.", "(555) 010-0142"),
        ("email", "Write to {} for more.", "jane.doe [at] example [dot] org"),
        ("card", "Charge the card {} please.", "4111.1111.1111.1111"),
        ("national_id", "The SSN is {} there.", "219-09-9999"),
        ("name", "The letter was signed by {} himself.", "Peter Schmidt"),
        ("name", "A patient of {} arrived.", "Dr. Zorblat"),
        ("address", "They live at {} now.", "42 Maple Street"),
        ("ip", "A login from {} failed.", "2001:db8::8a2e:370:7334"),
    ]
    negatives = [
        "Your order number 5550100142 has shipped.",
        "Lot 5927243074273351 and lot 0054994038693466 were sold.",
        "It weighs 219099999 kg and cost $ 1250.",
        "We met at the New York Public Library at 10:30:15.",
        "It ran from 1998-2004, see tracking 9400111899223100.",
    ]
    cases = [
        (template.format(value), [(kind, value)]) for kind, template, value in positives
    ]
    cases += [(text, []) for text in negatives]
    cases = [
        (f"{generate_text(n)}\n{text}", expected)
        for n in range(20)
        for text, expected in cases
    ]
    result = detect_pii(
        make_documents_df(spark, make_documents(text for text, _ in cases))
    )
    for (text, expected), row in zip(cases, collect_rows(result.findings, "doc_id")):
        assert [
            (s["kind"], text[s["start"] : s["end"]]) for s in row["spans"]
        ] == expected
    assert len(set(result.reliabilities.values())) > 4
