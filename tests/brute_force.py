"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import hashlib
import json
import math
import unicodedata
import zlib
from collections import Counter
from datetime import timedelta

import numpy as np
import regex

from tests.builders import utc


def normalize_text(text, nfkc=False):
    text = unicodedata.normalize("NFKC", text or "") if nfkc else text or ""
    return " ".join(regex.findall(r"\P{White_Space}+", text))


def trim_key(key):
    return key and regex.sub(r"^\p{White_Space}+|\p{White_Space}+$", "", key)


def build_review_text(row, nfkc=False):
    return f"{normalize_text(row['title'], nfkc)}. {normalize_text(row['text'], nfkc)}".strip(
        ". "
    )


def rule_violations(row, nfkc=False):
    timestamp_ms = row["timestamp_ms"]
    return {
        "invalid_rating": row["rating"] not in (1, 2, 3, 4, 5),
        "empty_text": not build_review_text(row, nfkc),
        "missing_parent_asin": not trim_key(row["parent_asin"]),
        "missing_user_id": not trim_key(row["user_id"]),
        "invalid_timestamp": timestamp_ms is None or abs(timestamp_ms) > 9223372036854,
    }


def clean_valid_reviews(raw_rows, nfkc=False):
    """Yield cleaned valid rows in source order, including duplicates."""
    for row in sorted(raw_rows, key=lambda row: row["source_row"]):
        if any(rule_violations(row, nfkc).values()):
            continue
        user_id = trim_key(row["user_id"])
        parent_asin = trim_key(row["parent_asin"])
        text = build_review_text(row, nfkc)
        natural_key = "|".join([user_id, parent_asin, str(row["timestamp_ms"]), text])
        bucket = zlib.crc32(user_id.encode()) % 10
        review_ts = utc(1970, 1, 1) + timedelta(milliseconds=row["timestamp_ms"])
        yield {
            **row,
            "review_id": hashlib.sha256(natural_key.encode()).hexdigest()[:24],
            "rating": int(row["rating"]),
            "low_rating": int(row["rating"] <= 2),
            "user_id": user_id,
            "parent_asin": parent_asin,
            "review_text": text,
            "text_length": len(text),
            "review_ts": review_ts,
            "review_year": review_ts.year,
            "helpful_vote": row["helpful_vote"] or 0,
            "split_name": {8: "validation", 9: "test"}.get(bucket, "train"),
        }


def facts(raw_rows, nfkc=False):
    first_by_id = {}
    for review in clean_valid_reviews(raw_rows, nfkc):
        first_by_id.setdefault(review["review_id"], review)
    return list(first_by_id.values())


def parse_json_object(line):
    try:
        value = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_review_records(line_rows):
    """Parse the well-formed lines of data files into typed raw review records."""

    def to_string(value):
        return value if value is None or isinstance(value, str) else json.dumps(value)

    def parse_number(value, pattern, cast):
        match = regex.fullmatch(pattern, to_string(value) or "")
        return cast(value) if match and abs(cast(value)) < 2**63 else None

    for row in line_rows:
        record = parse_json_object(row["line"])
        if record is None or not row["file_name"].endswith(".jsonl"):
            continue
        string_fields = ("title", "text", "asin", "parent_asin", "user_id")
        verified = to_string(record.get("verified_purchase"))
        yield {
            "source_row": row["line_no"],
            **{key: to_string(record.get(key)) for key in string_fields},
            "rating": parse_number(record.get("rating"), r"-?\d+(\.\d+)?", float),
            "timestamp_ms": parse_number(record.get("timestamp"), r"-?\d+", int),
            "helpful_vote": parse_number(record.get("helpful_vote"), r"-?\d+", int),
            "verified_purchase": {"true": True, "false": False}.get(verified),
        }


def terms(text):
    decomposed = unicodedata.normalize("NFKD", text.lower())
    unaccented = "".join(
        char for char in decomposed if unicodedata.combining(char) == 0
    )
    cleaned = "".join(
        c if c == "_" or unicodedata.category(c)[0] in "LN" else " " for c in unaccented
    )
    words = [word for word in cleaned.split(" ") if len(word) > 1]
    return Counter(words) + Counter(
        " ".join(bigram) for bigram in zip(words, words[1:])
    )


def vocabulary(reviews, max_features=50_000, min_df=2):
    """Return the IDF of each vocabulary term, sorted by term."""
    doc_freq, term_freq = Counter(), Counter()
    for review in reviews:
        counts = terms(review["review_text"])
        doc_freq.update(counts.keys())
        term_freq.update(counts)
    candidates = [term for term in doc_freq if doc_freq[term] >= min_df]
    top_terms = sorted(candidates, key=lambda term: (-term_freq[term], term))[
        :max_features
    ]
    return {
        term: math.log((1 + len(reviews)) / (1 + doc_freq[term])) + 1
        for term in sorted(top_terms)
    }


class Features:
    """Sparse TF-IDF matrix of reviews, with a final column of ones for the intercept."""

    def __init__(self, reviews, idf):
        term_index = {term: position for position, term in enumerate(idf)}
        entries = []
        for row, review in enumerate(reviews):
            counts = terms(review["review_text"])
            tfidf = {
                t: (1 + math.log(n)) * idf[t] for t, n in counts.items() if t in idf
            }
            norm = math.hypot(*tfidf.values())
            entries += [
                (row, term_index[term], weight / norm) for term, weight in tfidf.items()
            ]
            entries.append((row, len(idf), 1.0))
        self.rows, self.columns, self.values = map(np.array, zip(*entries))
        self.width = len(idf) + 1

    def times(self, vector):
        return np.bincount(self.rows, self.values * vector[self.columns])

    def transposed_times(self, vector):
        return np.bincount(self.columns, self.values * vector[self.rows], self.width)

    def probabilities(self, coefficients):
        return 1 / (1 + np.exp(-self.times(coefficients)))


def low_rating_labels(reviews):
    return np.array([review["rating"] <= 2 for review in reviews])


def fit_reference_classifier(train_reviews, idf):
    """Fit class-balanced logistic regression to convergence by gradient descent with momentum."""
    features = Features(train_reviews, idf)
    labels = low_rating_labels(train_reviews)
    sample_weights = np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    l2_mask = np.append(np.ones(len(idf)), 0)
    learning_rate = 2 / len(train_reviews)
    momentum = 1 - 2 * math.sqrt(learning_rate)
    coefficients = np.zeros(features.width)
    velocity = np.zeros(features.width)
    while True:
        lookahead = coefficients + momentum * velocity
        errors = sample_weights * (features.probabilities(lookahead) - labels)
        gradient = features.transposed_times(errors) + l2_mask * lookahead
        if np.linalg.norm(gradient) < 1e-4:
            return lookahead
        velocity = momentum * velocity - learning_rate * gradient
        coefficients += velocity


def roc_area(labels, scores):
    labels = np.array(labels, bool)
    scores = np.array(scores)
    if labels.all() or not labels.any():
        return None
    return float(np.mean(np.sign(scores[labels][:, None] - scores[~labels]) + 1) / 2)


def valid_scores_by_run(rows):
    """Return the valid labels and probabilities for each training run."""
    runs = {}
    for row in rows:
        label = row["actual_low_rating"]
        score = row["probability_low_rating"]
        if label in (0, 1) and score is not None and 0 <= score <= 1:
            runs.setdefault(row["job_name"], []).append((label, score))
    return {job: tuple(map(np.array, zip(*pairs))) for job, pairs in runs.items()}
