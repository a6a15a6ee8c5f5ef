"""Tests for publishing, registering and validating Silver tables, and for the transform job."""

import json
import statistics
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from feedback_lake import schemas
from feedback_lake.errors import CoverageError, MissingColumnsError
from feedback_lake.jobs import silver, transform
from feedback_lake.operators.frames import from_dicts
from feedback_lake.plans.products import dim_product
from feedback_lake.plans.reviews import fact_review
from feedback_lake.queries import silver as queries
from feedback_lake.sources.versions import read_current
from tests import brute_force
from tests.builders import (
    epoch_ms,
    product,
    product_line,
    raw_products,
    raw_reviews,
    read_rows,
    read_text,
    review,
    review_line,
    utc,
    write_jsonl,
)
from tests.comparison import assert_same_rows, collect_rows, collect_values


def test_fact_review_drops_duplicates_and_invalid_ratings(spark):
    whitespace_duplicate = review(text=" Works\twell", rating=1.0)
    raw_df = raw_reviews(spark, [review(), whitespace_duplicate, review(rating=9.0)])
    assert collect_values(
        fact_review(raw_df), "review_id", "review_text", "rating"
    ) == [("a09e16a01f744d672e276ad8", "Great. Works well", 5)]


def test_silver_publish_requires_full_product_coverage(spark, tmp_path):
    lines = [
        review_line(),
        review_line(),
        review_line(timestamp_ms=epoch_ms(2019, 5, 1)),
        "{",
    ]
    reviews = write_jsonl(tmp_path / "reviews" / "a.jsonl", lines)
    write_jsonl(
        tmp_path / "reviews" / "b.jsonl.tmp", [review_line(parent_asin="UNKNOWN")]
    )
    product_lines = [product_line(), product_line("OTHER")]
    metadata = write_jsonl(tmp_path / "products" / "a.jsonl", product_lines)
    root = tmp_path / "silver"

    silver.bronze_to_silver(spark, reviews, metadata, str(root))
    report = silver.bronze_to_silver(spark, reviews, metadata, str(root))
    assert (report["fact_review_rows"], report["dim_product_rows"]) == (2, 2)
    assert report["fact_review_path"] == str(root / "fact_review")
    assert [table.count() for table in silver.read_silver(spark, str(root))] == [2, 2]
    files = sorted(
        root.glob("fact_review/version=2/category=Electronics/*/*.snappy.parquet")
    )
    assert [path.parent.name for path in files] == [
        "review_year=2019",
        "review_year=2023",
    ]

    paths_before = sorted(root.rglob("*"))
    write_jsonl(
        tmp_path / "reviews" / "c.jsonl", [review_line(parent_asin="parent1")] * 2
    )
    with pytest.raises(CoverageError, match="^1 reviews have no product") as exc_info:
        silver.bronze_to_silver(spark, reviews, metadata, str(root))
    assert collect_values(exc_info.value.reviews, "parent_asin") == ["parent1"]
    assert sorted(root.rglob("*")) == paths_before


def make_fact_and_dim(spark, parent_asin, years, **product_overrides):
    rows = [
        review(parent_asin=parent_asin, timestamp_ms=epoch_ms(year, 1, 1))
        for year in years
    ]
    raw_products_df = raw_products(spark, [product(parent_asin, **product_overrides)])
    return fact_review(raw_reviews(spark, rows)), dim_product(raw_products_df)


def test_overwriting_category_preserves_other_categories(spark, tmp_path):
    root = str(tmp_path)
    special_category = "Home/Garden: 100%"
    silver.publish_silver(*make_fact_and_dim(spark, "A", [2020]), root)
    silver.register_silver(spark, root, "categories")
    original_files = {
        path: path.read_bytes() for path in tmp_path.glob("fact_review/**/*.parquet")
    }
    silver.publish_silver(
        *make_fact_and_dim(spark, "B", [2020, 2021]), root, special_category
    )
    silver.publish_silver(
        *make_fact_and_dim(spark, "B", [2022], price="20"), root, special_category
    )

    assert original_files == {path: path.read_bytes() for path in original_files}
    registered = [
        spark.table(f"categories.{name}") for name in (silver.FACTS, silver.PRODUCTS)
    ]
    for facts, products in (silver.read_silver(spark, root), registered):
        assert facts.schema == schemas.FACT_REVIEW
        partitions = collect_values(facts, "category", "review_year")
        assert partitions == [("Electronics", 2020), (special_category, 2022)]
        assert collect_values(products, "parent_asin", "price") == [
            ("A", 9.5),
            ("B", 20.0),
        ]
    for path in original_files:
        path.write_bytes(b"a made-up ruin that fails any scan")
    assert collect_values(
        registered[0].filter(col("category") == special_category), "rating"
    ) == [5]


@pytest.mark.parametrize("failing", ["asin", "store"])
def test_failed_write_preserves_previous_version_of_both_tables(
    spark, tmp_path, failing
):
    silver.publish_silver(*make_fact_and_dim(spark, "A", [2020]), str(tmp_path))
    error_expr = when(
        col("parent_asin") == "B", raise_error("disk full").cast("string")
    )
    facts, products = (
        table.withColumn(failing, error_expr) if failing in table.columns else table
        for table in make_fact_and_dim(spark, "B", [2021])
    )
    with pytest.raises(PySparkException, match="disk full"):
        silver.publish_silver(facts, products, str(tmp_path))
    current_tables = [
        read_current(spark, str(tmp_path / name), schemas.DIM_PRODUCT[:1])
        for name in (silver.FACTS, silver.PRODUCTS)
    ]
    for table in (*silver.read_silver(spark, str(tmp_path)), *current_tables):
        assert collect_values(table, "parent_asin") == ["A"]


def test_transform_job_preserves_other_categories(spark, tmp_path):
    source = write_jsonl(tmp_path / "in" / "a.jsonl", [review_line()])
    for category in ("Electronics", "Books"):
        report = transform.transform_reviews(spark, source, str(tmp_path), category)
        assert report["output_rows"] == 1
    stored_df = spark.read.parquet(transform.silver_path(str(tmp_path)))
    assert collect_values(stored_df, "category") == ["Books", "Electronics"]


def test_timestamps_are_truncated_to_seconds_only_when_requested(spark, tmp_path):
    reviews = write_jsonl(
        tmp_path / "reviews" / "a.jsonl", [review_line(timestamp_ms=1500)]
    )
    metadata = write_jsonl(tmp_path / "products" / "a.jsonl", [product_line()])
    for whole_seconds, microseconds in ((False, 500_000), (True, 0)):
        silver.bronze_to_silver(
            spark, reviews, metadata, str(tmp_path), "Books", whole_seconds
        )
        facts, _ = silver.read_silver(spark, str(tmp_path))
        assert collect_values(facts, "category", "review_ts") == [
            ("Books", utc(1970, 1, 1, 0, 0, 1, microseconds))
        ]


def test_reregistering_discovers_new_partitions_and_supports_pruning(spark, tmp_path):
    products = dim_product(raw_products(spark, [product()]))
    silver.write_silver(
        fact_review(raw_reviews(spark, [review()])), products, str(tmp_path)
    )
    silver.register_silver(spark, str(tmp_path), "registered")
    new_facts = fact_review(raw_reviews(spark, [review(timestamp_ms=0)]), "Books")
    new_facts.write.parquet(
        f"{tmp_path}/fact_review", "append", list(schemas.FACT_PARTITIONS)
    )
    silver.register_silver(spark, str(tmp_path), "registered")

    facts = spark.table("registered.fact_review")
    assert facts.schema == schemas.FACT_REVIEW
    assert collect_values(facts, "category", "review_year") == [
        ("Books", 1970),
        ("Electronics", 2023),
    ]
    for path in tmp_path.glob("fact_review/category=Books/*/*.parquet"):
        path.write_bytes(b"a made-up ruin that fails any scan")
    assert collect_values(facts.filter("review_year = 2023"), "rating") == [5]


def test_check_silver_counts_integrity_violations(spark, tmp_path):
    partition = {"category": "Electronics", "review_year": 2020}
    facts = [{"review_id": "a", "parent_asin": "P", "rating": 9, **partition}] * 2
    facts.append(
        {"review_id": "", "user_id": "u", "review_text": "t", "rating": 3, **partition}
    )
    products = [{"parent_asin": "P", "price": -1.0, "price_status": "valid"}] * 2 + [{}]
    silver.write_silver(
        from_dicts(spark, facts, schemas.FACT_REVIEW),
        from_dicts(spark, products, schemas.DIM_PRODUCT),
        str(tmp_path),
    )
    report = silver.check_silver(spark, str(tmp_path))
    assert list(report["fact_integrity"].values()) == [
        3,
        2,
        1,
        1,
        2,
        2,
        2,
        3,
        None,
        None,
    ]
    assert list(report["product_integrity"].values()) == [3, 1, 1, 3, 3, 2, 0, 0, 2]
    assert list(report["join_coverage"].values()) == [3, 2, 1, 66.67]


def test_rejects_are_quarantined_with_their_raw_values(spark, tmp_path):
    raw_df = raw_reviews(spark, [review(), review(rating=4.5, user_id="\u00a0")])
    silver.quarantine_rejects(raw_df, str(tmp_path))
    (row,) = pq.read_table(tmp_path / "rejected_reviews").to_pylist()
    assert (row["rating"], row["user_id"]) == (4.5, "\u00a0")
    assert (row["invalid_rating"], row["missing_user_id"], row["empty_text"]) == (
        True,
        True,
        False,
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_nfkc_normalization_matches_reference(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    expected = [
        {
            "source_row": row["source_row"],
            "title_clean": brute_force.normalize_text(row["title"], nfkc=True),
            "text_clean": brute_force.normalize_text(row["text"], nfkc=True),
            "review_text": (text := brute_force.build_review_text(row, nfkc=True)),
            "text_length": len(text),
            "changed_by_nfkc": text != brute_force.build_review_text(row),
        }
        for row in read_rows(input_dir, "raw_reviews")
    ]
    assert_same_rows(collect_rows(queries.review_text_nfkc(spark, input_dir)), expected)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_quality_report_accounts_for_every_input_line(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    lines = [
        row
        for row in read_rows(input_dir, "review_lines")
        if row["file_name"].endswith(".jsonl")
    ]
    records = list(brute_force.parse_review_records(lines))
    valid = list(brute_force.clean_valid_reviews(records, True))
    facts = brute_force.facts(records, True)
    violation_counts = Counter()
    for record in records:
        violation_counts.update(brute_force.rule_violations(record, nfkc=True))
    verified = [
        f["verified_purchase"] for f in facts if f["verified_purchase"] is not None
    ]
    expected = {
        "input_rows": len(records),
        "malformed_json_rows": len(lines) - len(records),
        **{f"{rule}_rows": count for rule, count in violation_counts.items()},
        "valid_rows_before_deduplication": len(valid),
        "duplicate_rows_removed": len(valid) - len(facts),
        "output_rows": len(facts),
        "verified_purchase_rate": round(statistics.fmean(verified), 4),
        "median_text_length": int(
            statistics.median(fact["text_length"] for fact in facts)
        ),
        "rating_distribution": [
            sum(f["rating"] == rating for f in facts) for rating in range(1, 6)
        ],
        "min_review_timestamp": min(fact["review_ts"] for fact in facts),
        "max_review_timestamp": max(fact["review_ts"] for fact in facts),
    }
    assert collect_rows(queries.review_transform_job(spark, input_dir)) == [expected]


def test_transform_job_writes_all_outputs(spark, tmp_path):
    days = [9, 3, 7, 1]
    lines = [
        review_line(timestamp_ms=epoch_ms(2021, 4, day), text="ＵＳＢ") for day in days
    ]
    lines += [review_line(timestamp_ms=epoch_ms(2021, 4, 9), text="USB", rating=1.0)]
    source = write_jsonl(tmp_path / "in" / "a.jsonl", lines)
    report = transform.transform_reviews(spark, source, str(tmp_path))

    files = sorted(
        tmp_path.glob("silver/reviews/category=Electronics/review_year=2021/*.parquet")
    )
    stored_rows = [
        row for path in files for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert [row["review_ts"].day for row in stored_rows] == sorted(days)
    assert {row["rating"] for row in stored_rows} == {5}
    gold_dir = tmp_path / "gold"
    assert (
        read_text(gold_dir / "rating_counts_csv", "*.csv")
        == "rating,review_count\n5,4\n"
    )
    assert "\n2021-04,5,4,4,2.0,10.0\n" in read_text(
        gold_dir / "monthly_rating_summary_csv", "*.csv"
    )
    assert len(pq.read_table(gold_dir / "monthly_rating_summary")) == 1
    features = pq.read_table(gold_dir / "model_features")
    assert features.column_names == [
        "review_id",
        "review_text",
        "rating",
        "review_year",
    ]
    saved_report = json.loads((gold_dir / "data_quality.json").read_text())
    assert (
        saved_report["duplicate_rows_removed"] == report["duplicate_rows_removed"] == 1
    )
    assert saved_report["min_review_timestamp"] == "2021-04-01T00:00:00+00:00"


def test_transform_job_reports_columns_missing_from_all_records(spark, tmp_path):
    record = json.loads(review_line(title=None))
    del record["asin"], record["rating"]
    source = write_jsonl(tmp_path / "in" / "a.jsonl", [json.dumps(record), "{}"])
    with pytest.raises(MissingColumnsError, match="columns: asin, rating$"):
        transform.transform_reviews(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_quality_report_handles_empty_input(spark, empty_dir):
    (report,) = collect_rows(queries.review_transform_job(spark, empty_dir))
    assert list(report.values()) == [*[0] * 10, None, None, [0] * 5, None, None]
