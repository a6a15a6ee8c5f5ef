"""Tests for the Bronze jobs that land samples and the metadata subset from files on disk."""

import hashlib
import io
import json
import re
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from feedback_lake import schemas
from feedback_lake.errors import SampleError
from feedback_lake.jobs.landing import audit_files, land_bronze
from feedback_lake.jobs.metadata_subset import land_subset, metadata_subset
from feedback_lake.jobs.samples import head_sample, segment_sample
from feedback_lake.plans.landed import file_audit
from feedback_lake.plans.sampling import ByteSource
from feedback_lake.sources import byte_ranges
from feedback_lake.sources.lines import read_lines
from feedback_lake.sources.versions import Versions
from tests import brute_force
from tests.builders import (
    product,
    raw_products,
    read_text,
    review_line,
    write_jsonl,
    write_rows,
)
from tests.comparison import collect_values

# Records with duplicates and multi-byte text, interspersed with synthetic malformed lines.
LINES = [
    (
        json.dumps({"n": n % 150, "é": "ü" * (n % 3)}, ensure_ascii=n < 300)
        if n % 41
        else "{cut"
    )
    for n in range(1, 600)
]
CONTENT = "".join(f"{line}\n" for line in LINES).encode()


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture
def source(tmp_path):
    write_jsonl(tmp_path / "source" / "1.jsonl", LINES[:250])
    return write_jsonl(tmp_path / "source" / "2.jsonl", LINES[250:])


def test_head_sample_is_source_prefix_ending_at_line_boundary(spark, source, tmp_path):
    manifest = head_sample(spark, source, str(tmp_path / "out"), byte_budget=9000)
    expected = CONTENT[: CONTENT.rindex(b"\n", 0, 9000) + 1]
    assert read_text(manifest["saved_path"], "*.jsonl").encode() == expected
    assert (manifest["requested_bytes"], manifest["saved_bytes"]) == (
        9000,
        len(expected),
    )
    assert manifest["saved_rows"] == expected.count(b"\n")
    assert (manifest["source_path"], manifest["sha256"]) == (source, sha256(expected))
    assert datetime.fromisoformat(manifest["created_at"]) <= datetime.now(timezone.utc)
    assert manifest["malformed_rows"] == expected.count(b"{cut")
    assert Versions(spark, str(tmp_path / "out")).manifest() == manifest


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"byte_budget": 0}, "at least 1"),
        ({"byte_budget": len(LINES[0])}, "no whole line"),
        ({"strict": True}, "not a JSON object"),
    ],
)
def test_head_sample_rejects_invalid_input(spark, source, tmp_path, options, complaint):
    with pytest.raises(SampleError, match=complaint):
        head_sample(spark, source, str(tmp_path / "out"), **options)
    assert not (tmp_path / "out").exists()


def test_segment_sample_contains_complete_records_from_its_windows(
    spark, source, tmp_path
):
    options = {"segments": 7, "window_bytes": 1500, "seed": 18}
    manifest = segment_sample(spark, source, str(tmp_path / "out"), **options)

    segment_bytes, sampled = len(CONTENT) // 7, []
    for i, start in enumerate(manifest["window_starts"]):
        segment_end = len(CONTENT) if i == 6 else (i + 1) * segment_bytes
        assert i * segment_bytes <= start <= segment_end - 1500
        sampled += [
            line.decode() for line in CONTENT[start : start + 1500].split(b"\n")[1:-1]
        ]
    valid = [line for line in sampled if brute_force.parse_json_object(line)]
    unique = {}
    for line in valid:
        unique.setdefault(str(json.loads(line)), line)
    assert read_text(manifest["saved_path"], "*.jsonl").splitlines() == list(
        unique.values()
    )
    counts = [
        manifest[f"{kind}_rows"]
        for kind in ("caught", "malformed", "repeated", "saved")
    ]
    assert counts == [
        len(sampled),
        len(sampled) - len(valid),
        len(valid) - len(unique),
        len(unique),
    ]
    assert min(counts) > 0

    rerun_manifest = segment_sample(spark, source, str(tmp_path / "out"), **options)
    assert rerun_manifest["content_digest"] == manifest["content_digest"]
    assert read_lines(spark, str(tmp_path / "out")).count() == len(unique)


@pytest.mark.parametrize(
    "options",
    [
        {"segments": 0},
        {"window_bytes": 0},
        {"segments": 4, "window_bytes": len(CONTENT) // 4},
        {"segments": 2, "window_bytes": 5000, "strict": True},
    ],
)
def test_segment_sample_rejects_invalid_input(spark, source, tmp_path, options):
    with pytest.raises(SampleError):
        segment_sample(spark, source, str(tmp_path / "out"), **options)


def test_window_excludes_line_at_start_and_includes_line_at_end(spark, tmp_path):
    source = ByteSource(spark, write_jsonl(tmp_path / "a.jsonl", ["{}"] * 6))
    assert collect_values(source.caught([3], 9), "byte_start") == [6, 9]


def test_windows_span_file_boundaries(spark, tmp_path):
    for i in range(10):
        write_jsonl(tmp_path / f"part [{i}].jsonl", [f'{{"n":{i}{n}}}' for n in "12"])
    sampled_df = ByteSource(spark, str(tmp_path)).caught([20, 130], 26)
    assert collect_values(sampled_df, "byte_start", "line") == [
        (27, '{"n":12}'),
        (36, '{"n":21}'),
        (135, '{"n":72}'),
        (144, '{"n":81}'),
    ]


@given(st.lists(st.sampled_from([b"\n", b"x", b"yy"])), st.integers(1, 9), st.data())
def test_byte_range_splits_yield_each_complete_line_once(parts, split_bytes, data):
    content = b"".join(parts)
    start, end = sorted(data.draw(st.integers(0, len(content))) for _ in range(2))
    lines = [
        (*match.span(), match[0].rstrip(b"\n"))
        for match in re.finditer(b".*\n|.+", content)
    ]
    actual = [
        line
        for offset in range(start, end, split_bytes)
        for line in byte_ranges.iter_complete_lines(
            pa.BufferReader(content), offset, min(offset + split_bytes, end), end
        )
    ]
    assert actual == [line for line in lines if start <= line[0] and line[1] <= end]


def test_sampling_large_file_reads_approximately_the_requested_bytes(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "large.jsonl").write_bytes(CONTENT * 2000)
    bytes_read = spark.sparkContext.accumulator(0)

    class ByteCountingFile(io.FileIO):
        def read(self, size):
            bytes_read.add(size)
            return io.FileIO.read(self, size)

    def open_counting_file(uri):
        return pa.PythonFile(ByteCountingFile(uri.removeprefix("file:")), "r")

    monkeypatch.setattr(byte_ranges, "open_for_reading", open_counting_file)
    source = ByteSource(spark, str(tmp_path / "large.jsonl"))
    for lines_df in (
        source.head(80_000),
        source.caught(source.window_starts(8, 10_000, 1), 10_000),
    ):
        bytes_read.value = 0
        assert (
            79_000
            < lines_df.selectExpr("sum(byte_end - byte_start)").first()[0]
            <= 80_000
        )
        assert 80_000 <= bytes_read.value <= 80_008


@pytest.mark.usefixtures("without_broadcasts")
def test_audit_reports_raw_stats_for_same_named_truncated_and_empty_files(
    spark, tmp_path
):
    # File name -> (content, line count, malformed line count). The truncated file is synthetic.
    files = {
        "category=A/part.jsonl": (CONTENT, len(LINES), LINES.count("{cut")),
        "category=B + C%/part.jsonl": (b"{}\n", 1, 0),
        "cut.jsonl": (b'{}\n{"rating"', 2, 1),
        "empty.jsonl": (b"", 0, 0),
        "notes.txt": (b"\xff\r\n", 1, None),
    }
    landing_dir = tmp_path / "landed files"
    for name, (content, *_) in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)
    columns = ("file_name", "byte_count", "sha256", "line_count", "malformed_lines")
    assert collect_values(file_audit(spark, str(landing_dir)), *columns) == [
        (name, len(content), sha256(content), *counts)
        for name, (content, *counts) in files.items()
    ]
    report = audit_files(spark, str(landing_dir / "cut.jsonl"), str(tmp_path / "audit"))
    assert (report["files"], report["byte_count"], report["malformed_lines"]) == (
        1,
        12,
        1,
    )


def test_bronze_is_partitioned_by_category_and_manifests_record_lineage(
    spark, tmp_path
):
    lines = [review_line(parent_asin="AZ"[n % 2], timestamp_ms=n) for n in range(300)]
    write_jsonl(source := tmp_path / "reviews.jsonl", lines)
    products = [product("A"), product("B")]
    write_rows(tmp_path / "shards" / "0.parquet", products, schemas.PRODUCT_RECORD)
    paths = str(source), str(tmp_path / "shards"), str(tmp_path / "bronze")
    manifests = land_bronze(spark, *paths, "Books", segments=4, window_bytes=2000)
    for (name, manifest), source_path in zip(manifests.items(), paths):
        content = read_text(
            tmp_path / "bronze" / name, "category=Books/*/lines/*.jsonl"
        ).encode()
        assert (manifest["source_path"], manifest["sha256"]) == (
            source_path,
            sha256(content),
        )
    reviews, metadata = manifests.values()
    assert (reviews["source_bytes"], reviews["requested_bytes"]) == (
        source.stat().st_size,
        8000,
    )
    assert (metadata["reviews_path"], metadata["saved_rows"]) == (
        reviews["saved_path"],
        1,
    )
    assert metadata["shards"] == [
        {"shard_name": "0.parquet", "source_rows": 2, "matching_rows": 1}
    ]


def test_metadata_subset_is_sorted_reports_coverage_and_is_replaced_atomically(
    spark, tmp_path
):
    review_lines = [
        review_line(parent_asin=key) for key in ("B", " A ", "A", "Z", "Y", None)
    ]
    reviews_path = write_jsonl(tmp_path / "reviews" / "a.jsonl", review_lines)
    first_shard = [product("B", price="None"), product("A"), product("UNREVIEWED")]
    write_rows(tmp_path / "shards" / "0.parquet", first_shard, schemas.PRODUCT_RECORD)
    write_rows(
        tmp_path / "shards" / "1.parquet",
        [product("A", store="X")],
        schemas.PRODUCT_RECORD,
    )
    output_dir = str(tmp_path / "subset")

    manifest = metadata_subset(
        spark, reviews_path, str(tmp_path / "shards"), output_dir
    )
    saved_text = read_text(manifest["saved_path"], "*.jsonl")
    records = [json.loads(line) for line in saved_text.splitlines()]
    assert [(record["parent_asin"], record["store"]) for record in records] == [
        ("A", "Shop"),
        ("B", "Shop"),
    ]
    assert manifest["saved_bytes"] == len(saved_text)
    assert manifest["coverage"]["conflicting_metadata_rows"] == 1
    assert manifest["coverage"]["review_level_join_coverage"] == 0.6
    assert manifest["validation"]["price_status"] == {
        "valid": 1,
        "missing": 1,
        "invalid": 0,
    }
    coverage = json.loads(read_text(output_dir, "*/reports/coverage.json"))
    assert [list(shard.values()) for shard in coverage["shards"]] == [
        ["0.parquet", 3, 2],
        ["1.parquet", 1, 1],
    ]
    unmatched = read_text(coverage["unmatched_keys_path"], "*.json").splitlines()
    assert [json.loads(line)["parent_asin"] for line in unmatched] == ["Y", "Z"]

    error_col = raise_error("lost").cast("string")
    failing_df = (
        raw_products(spark, [product("Z")])
        .repartition(1)
        .withColumn("shard_name", error_col)
    )
    with pytest.raises(PySparkException, match="lost"):
        land_subset(read_lines(spark, reviews_path), failing_df, output_dir)
    assert collect_values(read_lines(spark, output_dir), "line") == sorted(
        saved_text.splitlines()
    )
