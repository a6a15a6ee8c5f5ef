"""PII detection using weak supervision, without manually labelled data.

1. One pass over the texts generates candidates, and regex, gazetteer and context labelers vote.
2. Expectation-maximisation estimates each labeler's accuracy from the vote patterns of all
   candidates (Dawid and Skene, 1979), which gives every pattern a soft label.
3. A logistic span classifier is trained on those labels, using the votes, span shape and context
   words as features. It makes the final decision on each candidate.
"""

import json
import re
import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    concat,
    concat_ws,
    exp,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from feedback_lake.llm.corpus import Columns, annotate, bounded_sample, select_texts
from feedback_lake.llm.pii_labelers import (
    PREFILTER_PATTERN,
    KINDS,
    LABELERS,
    Candidate,
    generate_candidates,
    rule_spans,
)
from feedback_lake.llm.spans import SPANS_TYPE, iter_matching_texts
from feedback_lake.operators.frames import alias_columns
from feedback_lake.operators.scratch import materialize

NUM_FEATURES = 2**14

# The prior on each labeler's accuracy is equivalent to 16 correct votes out of 20.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
_TOLERANCE = 1e-9

_EPOCHS, _LEARNING_RATE, _PENALTY = 300, 0.5, 0.3

_CANDIDATES_TYPE = (
    "array<struct<kind: string, start: long, end: long, settled: boolean, "
    "votes: array<int>, features: array<int>>>"
)


class PiiResult(NamedTuple):
    """The findings as (doc_id, spans) rows, and the estimated accuracy of each labeler."""

    findings: DataFrame
    reliabilities: dict[str, float]


def detect_pii(
    docs: DataFrame, min_probability: float = 0.7, sample_rows: int = 5000
) -> PiiResult:
    """Detect the PII spans in each row, sorted by kind and then by start offset.

    Well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers are
    always reported. Candidates that overlap none of those are added if they score at least
    `min_probability`; added spans of different kinds may overlap. The classifier is trained on at
    most `sample_rows` candidates per kind and weak label (positive or negative). No text is shuffled.

    Null and empty texts have no spans, and duplicate rows each produce an output row. If there are
    no candidates, the labeler accuracies stay at their prior.
    """
    schema = f"rule_spans {SPANS_TYPE}, candidates {_CANDIDATES_TYPE}"
    scanned = materialize(annotate(select_texts(docs), lambda: _scan_block, schema))
    candidates = scanned.select("doc_id", inline("candidates"))

    # Safe to collect: there are at most 3 ** len(LABELERS) distinct vote patterns.
    patterns = sorted(candidates.groupBy("votes").count().collect())
    votes = np.array([row.votes for row in patterns]).reshape(-1, len(LABELERS))
    accuracies = estimate_labeler_accuracies(
        votes, np.array([row["count"] for row in patterns])
    )
    weights = _train_classifier(candidates, accuracies, sample_rows)

    def score_candidate(candidate: Column) -> Column:
        span_fields = [
            candidate[field].alias(field) for field in ("kind", "start", "end")
        ]
        terms = transform(
            candidate.features, lambda feature: _array_literal(weights)[feature]
        )
        return struct(
            *span_fields, *alias_columns(by_rule=lit(False), score=_logistic_sum(terms))
        )

    scored = transform(
        F.filter("candidates", lambda candidate: ~candidate.settled), score_candidate
    )
    accepted = F.filter(scored, lambda span: span.score >= min_probability)
    spans = _sort_spans(concat("rule_spans", accepted))
    findings = scanned.select("doc_id", spans.alias("spans"))
    return PiiResult(findings, dict(zip(LABELERS, accuracies.tolist())))


def estimate_labeler_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when not abstaining, from vote patterns and their counts.

    Assumes independent labeler errors and a uniform class prior.
    """
    num_votes = counts @ np.abs(votes)
    accuracies = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    delta = 1.0
    while delta > _TOLERANCE:
        pii_probs = _logistic(votes @ _log_odds(accuracies))[:, None]
        expected_correct = counts @ (
            (votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs)
        )
        updated = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            num_votes + _PRIOR_VOTES
        )
        accuracies, delta = updated, np.abs(updated - accuracies).max()
    return accuracies


def _scan_block(block: pa.Array) -> Columns:
    spans = [[]] * len(block)
    candidates = [[]] * len(block)
    for row, text in iter_matching_texts(block, PREFILTER_PATTERN):
        spans[row] = rule_spans(text)
        rule_mask = np.zeros(len(text), bool)
        for span in spans[row]:
            rule_mask[span.start : span.end] = True
        candidates[row] = [
            _featurize_candidate(candidate, rule_mask)
            for candidate in generate_candidates(text)
        ]
    return {"rule_spans": spans, "candidates": candidates}


def _featurize_candidate(candidate: Candidate, rule_mask: np.ndarray) -> tuple:
    kind, start, end, value, before, after = candidate
    votes = [labeler(candidate) for labeler in LABELERS.values()]
    vote_features = [f"{name}={vote}" for name, vote in zip(LABELERS, votes) if vote]
    shape = re.sub("[0-9]", "9", re.sub(r"[^\W\d]+", "a", value))
    span_features = [
        "bias",
        f"shape={shape}",
        *[f"before={word}" for word in re.findall(r"[^\W\d]+", before)[-2:]],
        *[f"after={word}" for word in re.findall(r"[^\W\d]+", after)[:1]],
    ]
    features = [
        *vote_features,
        *[f"{kind}:{span_feature}" for span_feature in span_features],
    ]
    feature_ids = [zlib.crc32(feature.encode()) % NUM_FEATURES for feature in features]
    return kind, start, end, bool(rule_mask[start:end].any()), votes, feature_ids


def _train_classifier(
    candidates: DataFrame, accuracies: np.ndarray, sample_rows: int
) -> np.ndarray:
    labeler_weights = _array_literal(_log_odds(accuracies))
    weighted_votes = zip_with(
        "votes", labeler_weights, lambda vote, log_odds: vote * log_odds
    )
    labelled = candidates.withColumn("label", _logistic_sum(weighted_votes))
    labelled = labelled.withColumn(
        "stratum", concat_ws(":", "kind", col("label") > 0.5)
    )
    stratum_sizes = dict(labelled.groupBy("stratum").count().collect())
    sample = bounded_sample(labelled, "stratum", stratum_sizes, sample_rows)
    rows = sorted(sample.select("stratum", "draw", "features", "label").collect())
    return _fit_logistic(
        [row.features for row in rows], np.array([row.label for row in rows])
    )


def _fit_logistic(examples: Sequence[Sequence[int]], labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression to soft labels and binary features with AdaGrad."""
    rows = np.repeat(np.arange(len(examples)), [len(example) for example in examples])
    features = np.array(
        [feature for example in examples for feature in example], np.int64
    )
    weights = np.zeros(NUM_FEATURES)
    squared_grad_sum = np.full(NUM_FEATURES, 1e-12)
    for _ in range(_EPOCHS):
        errors = _logistic(np.bincount(rows, weights[features], len(labels))) - labels
        gradient = (
            np.bincount(features, errors[rows], NUM_FEATURES) + _PENALTY * weights
        )
        squared_grad_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights


def _sort_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        return struct(
            *alias_columns(rank=array_position(lit(list(KINDS)), span.kind), span=span)
        )

    return sort_array(transform(spans, add_sort_key)).span


def _array_literal(values: np.ndarray) -> Column:
    return from_json(lit(json.dumps(values.round(6).tolist())), "array<double>")


def _logistic_sum(terms: Column) -> Column:
    return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
