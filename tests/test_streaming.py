"""Verify that streams match batch results regardless of micro-batch boundaries or crashes."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from feedback_lake import schemas
from feedback_lake.queries import inputs
from feedback_lake.queries import streams as queries
from feedback_lake.sources.tables import SCHEMAS
from feedback_lake.streaming import entry_points
from feedback_lake.streaming.coverage_gate import CoverageGate, union_input_streams
from feedback_lake.streaming.follow_up import FollowUp
from feedback_lake.streaming.incidents import LowRatingBursts, ProductAlerts
from feedback_lake.streaming.ingest import SilverIngest
from feedback_lake.streaming.job import _is_first_in_batch, deduplicate_stream
from feedback_lake.streaming.model_monitor import ModelMonitor
from feedback_lake.streaming.rating_monthly import RatingMonthly
from feedback_lake.streaming.sources import read_lines_stream, read_parquet_stream
from tests import brute_force
from tests.builders import (
    DAY_MS,
    epoch_ms,
    with_source_rows,
    product,
    read_rows,
    review,
    review_line,
    utc,
    write_jsonl,
    write_rows,
)
from tests.comparison import assert_matches_sql, collect_rows, collect_values


def crash_after_writing(job, stream, crashing_batch):
    """Fail the stream after a batch is written but before Spark commits it to the checkpoint."""
    original_write_batch = job.write_batch

    def write_and_crash(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        if batch_id == crashing_batch:
            raise RuntimeError("power cut")

    job.write_batch = write_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.drain(stream, state_partitions=2)
    job.write_batch = original_write_batch


@pytest.mark.parametrize(
    "name",
    [
        "stream_coverage_gate",
        "stream_low_rating_bursts",
        "stream_model_monitor",
        "stream_product_alerts",
        "stream_rating_monthly",
        "stream_score_reviews",
    ],
)
def test_restart_after_crash_does_not_lose_or_duplicate_rows(
    spark, odd_dir, tmp_path, name
):
    def make_three_batch_stream(table):
        rows = read_rows(odd_dir, table)
        for part in range(3):
            write_rows(
                tmp_path / table / f"{part}.parquet", rows[part::3], SCHEMAS[table]
            )
        return read_parquet_stream(
            spark, str(tmp_path / table), SCHEMAS[table], files_per_batch=1
        )

    root = str(tmp_path / "job")
    reviews = make_three_batch_stream("raw_reviews")
    model = inputs.saved_model(spark, odd_dir)
    products = inputs.products(spark, odd_dir)
    combined_stream = union_input_streams(
        reviews, make_three_batch_stream("raw_products")
    )
    job, stream = {
        "stream_coverage_gate": (CoverageGate(spark, root), combined_stream),
        "stream_low_rating_bursts": (LowRatingBursts(spark, root), reviews),
        "stream_model_monitor": (
            ModelMonitor(spark, root),
            make_three_batch_stream("past_predictions"),
        ),
        "stream_product_alerts": (ProductAlerts(spark, root), reviews),
        "stream_rating_monthly": (RatingMonthly(spark, root), reviews),
        "stream_score_reviews": (FollowUp(spark, root, model, products), reviews),
    }[name]
    crash_after_writing(job, stream, crashing_batch=1)
    assert_matches_sql(job.drain(stream), name, odd_dir)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_ingestion_stores_one_complete_record_per_review(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    stored_df = queries.stream_silver_ingest(spark, input_dir)
    records = brute_force.parse_review_records(read_rows(input_dir, "review_lines"))
    valid_rows = list(brute_force.clean_valid_reviews(records))
    assert collect_values(stored_df, "review_id") == sorted(
        {row["review_id"] for row in valid_rows}
    )
    candidate_rows = {
        tuple(row[name] for name in stored_df.columns) for row in valid_rows
    }
    assert {tuple(row.values()) for row in collect_rows(stored_df)} <= candidate_rows


def test_ingestion_picks_up_new_files_and_quarantines_bad_lines(spark, tmp_path):
    # The truncated JSON line is synthetic test data.
    initial_lines = [review_line(), '{"cut', '{"cut', review_line(rating=0, user_id="")]
    landing_dir = write_jsonl(tmp_path / "in" / "a.jsonl", initial_lines)
    root = str(tmp_path / "out")
    job = SilverIngest(spark, root)
    crash_after_writing(job, read_lines_stream(spark, landing_dir), crashing_batch=0)
    write_jsonl(
        tmp_path / "in" / "b.jsonl", [review_line(), review_line(timestamp_ms=0)]
    )
    write_jsonl(tmp_path / "in" / "c.jsonl.tmp", [review_line(timestamp_ms=1)])
    entry_points.stream_ingest(spark, landing_dir, root)

    assert collect_values(job.result(), "review_year") == [1970, 2023]
    assert (tmp_path / "out/fact_review/category=Electronics/review_year=1970").is_dir()
    assert collect_values(job.quarantine(), "file_name", "reasons") == [
        ("a.jsonl", ["invalid_rating", "missing_user_id"]),
        ("a.jsonl", ["malformed"]),
        ("a.jsonl", ["malformed"]),
    ]


def test_hot_keys_are_partially_deduplicated_before_shuffle(spark):
    duplicates_df = spark.range(30_000, numPartitions=1).selectExpr(
        "string(id % 3) AS key", "id"
    )
    deduplicated_df = deduplicate_stream(duplicates_df.filter("id > 0"), "key")
    assert collect_values(deduplicated_df, "key", "id") == [
        ("0", 3),
        ("1", 1),
        ("2", 2),
    ]
    assert duplicates_df.filter(_is_first_in_batch("key")).count() == 9


def land_rows(landing_dir, rows, schema=schemas.RAW_REVIEWS):
    write_rows(
        landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
        with_source_rows(rows),
        schema,
    )
    return str(landing_dir)


def test_review_is_pending_until_its_product_arrives(spark, tmp_path):
    reviews_dir = land_rows(
        tmp_path / "reviews", [review(parent_asin="A"), review(parent_asin="B")]
    )
    gate = CoverageGate(spark, str(tmp_path / "gate"))
    for product_keys, expected_pending in ((["A", "b"], ["B"]), ([" B", "B", "A"], [])):
        products_dir = land_rows(
            tmp_path / "crawl",
            [product(key) for key in product_keys],
            schemas.PRODUCT_RECORD,
        )
        entry_points.stream_gate(spark, reviews_dir, products_dir, str(gate.root))
        assert collect_values(gate.waiting(), "parent_asin") == expected_pending
    assert collect_values(gate.result(), "gate_status") == ["released", "released"]


def make_reviews_on_days(*days, rating=1.0):
    return [
        review(rating=rating, timestamp_ms=epoch_ms(2023, 1, 2) + day * DAY_MS)
        for day in days
    ]


def test_late_reviews_retract_alert_and_lower_rated_duplicate_restores_it(
    spark, tmp_path
):
    root = str(tmp_path / "alerts")
    steps = [
        (make_reviews_on_days(0, 1, 2), [(3, 3)]),
        (make_reviews_on_days(3, 4, 5, 6, rating=5.0), []),
        (make_reviews_on_days(6), [(7, 4)]),
    ]
    for rows, expected_alerts in steps:
        entry_points.stream_alerts(spark, land_rows(tmp_path / "in", rows), root)
        result = ProductAlerts(spark, root).result()
        assert (
            collect_values(result, "review_count", "low_rating_count")
            == expected_alerts
        )


def test_late_review_merges_two_sessions_into_one_burst(spark, tmp_path):
    root = str(tmp_path / "bursts")
    entry_points.stream_bursts(
        spark, land_rows(tmp_path / "in", make_reviews_on_days(0, 14, 22)), root
    )
    assert LowRatingBursts(spark, root).result().isEmpty()
    entry_points.stream_bursts(
        spark, land_rows(tmp_path / "in", make_reviews_on_days(7, 0)), root
    )
    result = LowRatingBursts(spark, root).result()
    assert collect_values(result, *result.columns[1:]) == [
        (utc(2023, 1, 2), utc(2023, 1, 16), 3)
    ]


def test_bursts_span_year_boundary_without_rewriting_unaffected_partitions(
    spark, tmp_path
):
    root = str(tmp_path / "bursts")
    for days in ([-2000, 2, 9], [-4], [16]):
        entry_points.stream_bursts(
            spark, land_rows(tmp_path / "in", make_reviews_on_days(*days)), root
        )
    job = LowRatingBursts(spark, root)
    assert collect_values(job.runs.read(), "review_year", "low_rating_count") == [
        (2017, 1),
        (2022, 4),
    ]
    assert len(list(tmp_path.glob("bursts/runs/*/review_year=2017"))) == 1


@contextmanager
def unreadable(files):
    """Temporarily corrupt the given files so that any scan of them fails."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"rubbish")
    yield
    for path, content in original_contents.items():
        assert path.read_bytes() == b"rubbish"
        path.write_bytes(content)


@pytest.mark.parametrize(
    ("start", "job", "history", "rows"),
    [
        (entry_points.stream_monthly, RatingMonthly, "ledger/**/*.parquet", 2),
        (entry_points.stream_alerts, ProductAlerts, "alerts/**/*.parquet", 1),
    ],
)
def test_single_row_batch_skips_unaffected_time_partitions(
    spark, tmp_path, start, job, history, rows
):
    root = tmp_path / "job"
    start(
        spark,
        land_rows(tmp_path / "in", make_reviews_on_days(-700, -699, -698)),
        str(root),
    )
    with unreadable(root.glob(history)):
        start(spark, land_rows(tmp_path / "in", make_reviews_on_days(0)), str(root))
    assert job(spark, str(root)).result().count() == rows


def test_coverage_gate_skips_history_scan_for_new_reviews_and_unreviewed_products(
    spark, tmp_path
):
    def run_batch(reviewed_asins, product_asin, user_id):
        rows = [review(parent_asin=key, user_id=user_id) for key in reviewed_asins]
        products_dir = land_rows(
            tmp_path / "crawl", [product(product_asin)], schemas.PRODUCT_RECORD
        )
        entry_points.stream_gate(
            spark,
            land_rows(tmp_path / "in", rows),
            products_dir,
            str(tmp_path / "gate"),
        )

    run_batch("AB", "A", "first")
    with unreadable(tmp_path.glob("gate/**/*.parquet")):
        run_batch("AB", "C", "second")
    result = CoverageGate(spark, str(tmp_path / "gate")).result()
    expected = [("A", "released")] * 2 + [("B", "waiting")] * 2
    assert collect_values(result, "parent_asin", "gate_status") == expected


def test_state_holds_only_flagged_reviews_and_excludes_text(spark, small_dir, tmp_path):
    model = inputs.saved_model(spark, small_dir)
    products = inputs.products(spark, small_dir)
    job = FollowUp(spark, str(tmp_path), model, products)
    state_df = job.transform(inputs.raw_reviews(spark, small_dir))
    assert "review_text" not in state_df.columns
    assert set(collect_values(state_df, "predicted_low_rating")) == {1}


def test_duplicate_with_lower_source_row_replaces_counted_review(spark, tmp_path):
    root = str(tmp_path / "monthly")
    for source_row, rating, expected_rating in (
        (5, 5.0, 5.0),
        (3, 1.0, 1.0),
        (4, 2.0, 1.0),
    ):
        landing_dir = land_rows(
            tmp_path / "in", [review(source_row=source_row, rating=rating)]
        )
        entry_points.stream_monthly(spark, landing_dir, root)
        result = RatingMonthly(spark, root).result()
        assert collect_values(result, "review_count", "average_rating") == [
            (1, expected_rating)
        ]
