"""Edge-case tests for column expressions."""

import hashlib
import json
import math
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from feedback_lake.functions import (
    canonical,
    labels,
    numbers,
    product_values,
    text,
    times,
)
from feedback_lake.functions.terms import count_terms
from feedback_lake.operators.frames import from_dicts
from tests import brute_force
from tests.builders import utc
from tests.comparison import collect_rows

VALUE = "value"


def evaluate(spark, expression, values, data_type="string"):
    df = from_dicts(spark, [{VALUE: value} for value in values], f"{VALUE} {data_type}")
    return [
        row["result"] for row in collect_rows(df.select(expression.alias("result")))
    ]


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_normalize_text_only_changes_whitespace(spark):
    cases = {
        "  Great\n\tproduct  ": "Great product",
        None: "",
        "a\u00a0\u2003b\x85c\x0b": "a b c",
        "trailing newline\n": "trailing newline",
        "zero\u200bwidth \x1f<br />": "zero\u200bwidth \x1f<br />",
    }
    assert_expression_results(spark, text.normalize_text(VALUE), cases)


def test_strip_and_normalize_text_use_same_whitespace_definition(spark):
    characters = [chr(code) for code in range(1, 0x3100)]
    stripped = evaluate(spark, text.strip(VALUE), characters)
    assert stripped == evaluate(spark, text.normalize_text(VALUE), characters)
    assert stripped == [
        brute_force.normalize_text(character) for character in characters
    ]


def test_nfkc_normalization(spark):
    cases = {
        "ＵＳＢ ﬁts ½…": "USB fits 1⁄2...",
        "e\u0301": "é",
        "plain": "plain",
        "": "",
        None: None,
    }
    assert_expression_results(spark, text.to_nfkc(VALUE), cases)


@pytest.mark.parametrize(
    ("status", "prices"),
    [
        ("valid", ["0", "19.99", " 24.48\u00a0", "1e2", "+.5", "5."]),
        ("missing", [None, "", "\t", "None", " NULL ", "nan"]),
        ("invalid", ["—", "from 24.48", "-1", "$12.99", "1,299.00"]),
        ("invalid", ["1_000", "8.25d", "1e999", "Infinity", "５"]),
    ],
)
def test_price_status_and_parsing(spark, status, prices):
    assert set(evaluate(spark, product_values.price_status(col(VALUE)), prices)) == {
        status
    }
    expected = [float(price) if status == "valid" else None for price in prices]
    assert evaluate(spark, product_values.parse_price(col(VALUE)), prices) == expected


def test_exact_halves_are_rounded_away_from_zero(spark):
    cases = {1005: 1.01, -1005: -1.01, 1004: 1.0, 2675: 2.68}
    assert_expression_results(
        spark, numbers.rounded_ratio(VALUE, lit(1000), 2), cases, "bigint"
    )
    assert_expression_results(
        spark, numbers.percent(lit(1), VALUE, 4), {3: 33.3333, 0: None}, "bigint"
    )


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([0.1234, 0.1235, math.nan, math.inf, None], 0.1235),
        ([1e300, 3e300], 2e300),
        ([math.nan], None),
    ],
)
def test_rounded_mean(spark, values, mean):
    assert evaluate(spark, numbers.rounded_mean(VALUE, 4), values, "double") == [mean]


@pytest.mark.usefixtures("without_broadcasts")
def test_calendar_fields_ignore_the_session_time_zone(spark):
    before_epoch = utc(1969, 12, 31, 23, 59, 59, 999000)
    sunday = utc(2023, 12, 31, 23)
    months = {before_epoch: "1969-12", sunday: "2023-12"}
    assert_expression_results(spark, times.utc_month(VALUE), months, "timestamp")
    weeks = {before_epoch: utc(1969, 12, 29), sunday: utc(2023, 12, 25)}
    assert_expression_results(spark, times.utc_week_start(VALUE), weeks, "timestamp")


def test_user_split_bucket(spark):
    assert_expression_results(
        spark, labels.user_split_bucket(col(VALUE)), {"USER1": 9, "héü": 8}
    )


def test_canonical_json(spark):
    cases = {
        '{ "b": [2, 1], "a": {"z": null, "Y": 0} }': '{"a":{"Y":0,"z":null},"b":[2,1]}',
        '{"a": "\\u00e9\\/"}': '{"a":"é/"}',
        '{"a": 5, "b": 5.00, "c": 1e2}': '{"a":5,"b":5.0,"c":100.0}',
        '{"a": "\\u001F\\u000A"}': '{"a":"\\u001f\\n"}',
        '{"a": NaN}': None,
        "[]": None,
        "": None,
    }
    assert_expression_results(spark, canonical.canonical_json(VALUE), cases)
    expected_keys = {
        line: canonical_line and hashlib.sha256(canonical_line.encode()).hexdigest()
        for line, canonical_line in cases.items()
    }
    assert_expression_results(spark, canonical.record_key(VALUE), expected_keys)


def test_json_incompatible_values_are_replaced_at_any_depth(spark):
    row = {
        "z": [math.nan, math.inf, 1.0],
        "m": [("k", {"x": -math.inf, "raw": b"ok\xff"})],
    }
    df = from_dicts(
        spark, [row], "z array<double>, m map<string,struct<x:float,raw:binary>>"
    )
    (line,) = canonical.with_json_line(df, df.schema).select("line").first()
    assert line == '{"m":{"k":{"raw":"ok\ufffd","x":null}},"z":[null,null,1.0]}'


def test_spark_json_lines_match_canonical_form(spark):
    texts = [chr(code) for code in (*range(0x100), 0x2028, 0x1F44D)] + [
        "\\u001F",
        "1E5,",
        None,
    ]
    doubles = [4.0, 0.1 + 0.2, 1e7, 1e-3, 1e-4, 1e16, 2e23, -0.0, 123456.789, None]
    rows = [
        {
            "z": text,
            "é": [None, {"b": doubles[i % len(doubles)], "a": [text]}],
            "B": None,
        }
        for i, text in enumerate(texts)
    ]
    df = from_dicts(
        spark, rows, "z string, `é` array<struct<b:double,a:array<string>>>, B int"
    )
    json_options = {"ensure_ascii": False, "sort_keys": True, "separators": (",", ":")}
    actual = [row.line for row in canonical.with_json_line(df, df.schema).collect()]
    assert actual == [json.dumps(row, **json_options) for row in rows]


def test_content_digest_ignores_order_but_not_duplicates(spark):
    digest = canonical.content_digest(VALUE)
    assert evaluate(spark, digest, "abc") == evaluate(spark, digest, "cab")
    assert evaluate(spark, digest, "abc") != evaluate(spark, digest, "abccc")


def counted(texts):
    counts = count_terms(pa.array(texts, pa.string()))
    counters = [Counter() for _ in texts]
    for row_index, term_index, count in zip(counts.row, counts.term, counts.count):
        counters[row_index][counts.terms[term_index].as_py()] = count
    return counters


def test_short_tokens_and_punctuation_are_dropped_without_breaking_bigrams():
    assert counted(["It's a Hub. OK", None, "Brand™"]) == [
        Counter(["it", "hub", "ok", "it hub", "hub ok"]),
        Counter(),
        Counter(["brandTM"]),
    ]


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.text("aAb _.'\t\u00a0é\u0301ΣİＡﬁ™½が👍1") | st.text(), max_size=6))
def test_batched_term_counts_match_per_text_counts(texts):
    assert counted(texts) == [brute_force.terms(value) for value in texts]
