"""Tests for reading and writing files, catalog tables and versioned tables."""

import json
import random

import pytest
from pyspark.errors import PySparkException

from feedback_lake import schemas
from feedback_lake.errors import MissingColumnsError, OutputExistsError
from feedback_lake.operators.frames import from_dicts
from feedback_lake.plans.subset import count_reviews_by_key
from feedback_lake.queries import gold
from feedback_lake.session import temporary_settings
from feedback_lake.sources.catalog import Namespace
from feedback_lake.sources.jsonl import (
    parse_products,
    parse_reviews,
    with_parsed_record,
)
from feedback_lake.sources.lines import read_lines
from feedback_lake.sources.predictions import register_predictions, write_predictions
from feedback_lake.sources.shards import read_product_shards
from feedback_lake.sources.splits import TRAINING_INPUT_SCHEMA, read_split
from feedback_lake.sources.versions import VersionedTable
from tests import brute_force
from tests.builders import (
    make_lines_df,
    product,
    product_line,
    review_line,
    write_jsonl,
    write_rows,
)
from tests.comparison import collect_rows, collect_values


def test_line_is_malformed_unless_single_strict_json_object(spark):
    # Synthetic inputs: handwritten edge cases plus random mutations of a valid line.
    lines = [
        "{}",
        ' {"a": 1}\r',
        '{"a": 1, "a": 2}',
        "{}{}",
        "{},{}",
        "{},0]",
        "{}]",
        "{} x",
    ]
    lines += ['{"a": 1,}', '{"a": NaN}', '{"a": 01}', '{"a": "\t"}']
    lines += ["\ufeff{}", "\x0c{}", "", "null"]
    rng = random.Random(0)
    valid_line = '{"a": [1.5e3, true, null], "b": {"c": "d\\n\\u00e9"}}'
    for _ in range(3000):
        offset = rng.randrange(len(valid_line) + 1)
        inserted = rng.choice([*'{}[],:"\\ 0-.e', ""])
        lines.append(
            valid_line[:offset] + inserted + valid_line[offset + rng.randint(0, 2) :]
        )
    parsed = collect_rows(
        with_parsed_record(make_lines_df(spark, lines)).drop("record"), "line_no"
    )
    mismatches = [
        r
        for r in parsed
        if r["malformed"] != (brute_force.parse_json_object(r["line"]) is None)
    ]
    assert not mismatches


@pytest.mark.parametrize(
    ("field", "readings"),
    [
        ("rating", [(4, 4.0), ("4.5", 4.5), (1e2, 100.0)]),
        ("rating", [("five", None), ("NaN", None), (True, None)]),
        (
            "helpful_vote",
            [("15", 15), (-1, -1), ("1,204", None), (2**63, None), ([], None)],
        ),
        (
            "timestamp_ms",
            [(2**63 - 1, 2**63 - 1), (str(-(2**63)), -(2**63)), (False, None)],
        ),
        (
            "verified_purchase",
            [("true", True), (False, False), ("yes", None), (1, None)],
        ),
        (
            "title",
            [
                (2020, "2020"),
                (True, "true"),
                (" é\n👍", " é\n👍"),
                ("", ""),
                (None, None),
            ],
        ),
    ],
)
def test_unparseable_value_nulls_only_its_own_field(spark, field, readings):
    lines = [review_line(**{field: raw_value}) for raw_value, _ in readings]
    parsed = collect_rows(
        parse_reviews(make_lines_df(spark, lines)).drop("record"), "line_no"
    )
    assert [row[field] for row in parsed] == [expected for _, expected in readings]
    assert {row["user_id"] for row in parsed} == {"USER1"}


def test_parser_preserves_integer_literals_and_accepts_oversized_values(spark):
    numbers = ["-0", "1234567890" * 4 + "12", "1234567890" * 4 + "13", "9" * 1100]
    lines = [
        f'{{"user_id": {number}, "parent_asin": {number}, "rating": 4}}'
        for number in numbers
    ]
    lines.append(f'{{"user_id": "a", "rating": 4, "x": {"[" * 1100}{"]" * 1100}}}')
    lines.append(
        '{"user_id": "first", "rating": 4, "parent_asin": "P", "user_id": "last"}'
    )
    parsed = collect_rows(
        parse_reviews(make_lines_df(spark, lines)).drop("record"), "line_no"
    )
    assert [row["user_id"] for row in parsed] == [*numbers, "a", "last"]
    assert {(row["malformed"], row["rating"]) for row in parsed} == {(False, 4.0)}
    assert collect_values(
        count_reviews_by_key(make_lines_df(spark, lines)), "parent_asin"
    ) == [None, "P"]


def test_reads_do_not_modify_session_state(spark, tmp_path, small_dir):
    initial_state = spark.conf.getAll, spark.catalog.listDatabases()
    parse_reviews(
        read_lines(spark, write_jsonl(tmp_path / "a.jsonl", [review_line()]))
    ).count()
    assert gold.gold_model_training(spark, small_dir).count() > 0
    assert (spark.conf.getAll, spark.catalog.listDatabases()) == initial_state


def test_nested_product_fields_keep_their_types(spark):
    line = product_line(
        images=[{"thumb": "t", "extra": 1}], features=["a", None], details={"k": 1}
    )
    (row,) = collect_rows(parse_products(make_lines_df(spark, [line])).drop("record"))
    assert row["images"] == [
        {"thumb": "t", "large": None, "variant": None, "hi_res": None}
    ]
    assert (row["features"], row["details"], row["videos"]) == (
        ["a", None],
        '{"k":1}',
        None,
    )


def test_read_lines_preserves_file_and_line_order_across_splits(spark, tmp_path):
    lines = [json.dumps({"n": index, "pad": "x" * 90}) for index in range(12_000)]
    lines[5], lines[6] = "", "{}\r"
    write_jsonl(tmp_path / "b.jsonl", lines[10:11_000])
    write_jsonl(tmp_path / "a.jsonl", lines[:10])
    write_jsonl(tmp_path / "category=Home & Garden" / "c.jsonl", lines[11_000:])
    write_jsonl(tmp_path / "a.manifest.json", ["{}"])
    write_jsonl(tmp_path / "d.jsonl.tmp", ["{}"])
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "300000"}):
        rows = collect_rows(read_lines(spark, str(tmp_path)), "line_no")
    assert [row["line"] for row in rows] == lines
    assert len({row["line_no"] for row in rows}) == len(lines)
    assert read_lines(spark, str(tmp_path), data_only=False).count() == len(lines) + 2
    assert read_lines(spark, str(tmp_path / "a.jsonl")).count() == 10


def test_shard_rows_are_numbered_in_file_name_order(spark, tmp_path):
    write_rows(tmp_path / "1.parquet", [product("C")], schemas.PRODUCT_RECORD)
    write_rows(
        tmp_path / "0.parquet", [product("B"), product("A")], schemas.PRODUCT_RECORD
    )
    (tmp_path / "notes.txt").write_text("not a shard")
    rows = collect_rows(read_product_shards(spark, str(tmp_path)), "source_row")
    assert [(row["shard_name"], row["parent_asin"]) for row in rows] == [
        ("0.parquet", "B"),
        ("0.parquet", "A"),
        ("1.parquet", "C"),
    ]


def test_read_split_ignores_metadata_files(spark, tmp_path):
    write_rows(tmp_path / "no extension", [{"review_id": "a"}], TRAINING_INPUT_SCHEMA)
    write_rows(
        tmp_path / "deeper" / "b.parquet", [{"review_id": "b"}], TRAINING_INPUT_SCHEMA
    )
    for name in ("_SUCCESS", "query.manifest", "query.metadata"):
        (tmp_path / name).write_text("not data")
    assert collect_values(read_split(spark, str(tmp_path)), "review_id") == ["a", "b"]


def test_read_split_reports_missing_columns(spark, tmp_path):
    write_rows(tmp_path / "a.parquet", [{"review_id": "a"}], TRAINING_INPUT_SCHEMA[:4])
    with pytest.raises(MissingColumnsError, match="low_rating, rating"):
        read_split(spark, str(tmp_path))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng, alphabet = random.Random(0), [
        *"\\\",\r\n \t#'é👍a\x00\ufeff",
        "null",
        "review_id",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(6000)]
    rows = [
        {"review_id": a, "user_id": b, "parent_asin": ""}
        for a, b in zip(texts, texts[1:])
    ]
    write_predictions(
        from_dicts(spark, rows, schemas.PREDICTIONS), str(tmp_path / "csv")
    )
    namespace = Namespace(spark, "csv_trip", str(tmp_path))
    stored_df = register_predictions(namespace, str(tmp_path / "csv"))
    assert collect_values(stored_df, "review_id", "user_id") == sorted(
        zip(texts, texts[1:])
    )
    assert set(collect_values(stored_df, "parent_asin", "rating")) == {(None, None)}


def test_registering_existing_table_at_different_location_raises(spark, tmp_path):
    root = tmp_path / "it's a lake"
    namespace = Namespace(spark, "one_place", str(root))
    df = spark.range(2)
    namespace.create("numbers", df, str(root / "a"))
    assert namespace.register("numbers", f"{root}/a/", df.schema).count() == 2
    with pytest.raises(OutputExistsError, match="already points at"):
        namespace.register("numbers", str(root / "b"), df.schema)


def test_versioned_table_survives_failed_write_and_replaces_only_given_partitions(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), ["part"])
    first_version = table.replace(spark.range(4).selectExpr("id % 2 AS part", "id"))
    snapshot_df = table.read()
    with pytest.raises(PySparkException, match="disk full"):
        error_expr = "bigint(raise_error('disk full')) AS id"
        table.replace(spark.range(1).selectExpr("id AS part", error_expr))
    assert table.latest() == first_version

    table.replace(spark.range(9, 10).selectExpr("id % 2 AS part", "id"), only=[(1,)])
    assert collect_values(table.read(), "part", "id") == [(0, 0), (0, 2), (1, 9)]
    assert (
        collect_values(snapshot_df, "id")
        == collect_values(table.read(first_version), "id")
        == [0, 1, 2, 3]
    )
    assert str(table.folder(first_version)) not in table.superseded_folders()
