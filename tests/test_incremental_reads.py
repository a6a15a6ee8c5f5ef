"""Incremental loads avoid redundant batch and table scans while still handling edge-case rows.

All reviews and products here are synthetic.
"""

import pytest

from feedback_lake import schemas
from feedback_lake.errors import ReconciliationError
from feedback_lake.jobs.gold import MODEL_TRAINING, PRODUCT_MONTHLY, build_gold_tables
from feedback_lake.jobs.incremental import FactStore, IncrementalLake
from feedback_lake.jobs.silver import read_silver
from feedback_lake.operators.joins import HotKeys
from feedback_lake.plans import gold
from feedback_lake.plans.products import dim_product
from feedback_lake.sources.tables import read_raw_reviews
from tests.builders import (
    epoch_ms,
    with_source_rows,
    product,
    raw_products,
    raw_reviews,
    review,
    make_sentiment_reviews,
    utc,
    write_rows,
)
from tests.comparison import assert_same_rows, collect_rows, collect_values

SIZE = 1000
REVIEWS = with_source_rows(make_sentiment_reviews(SIZE))


@pytest.fixture
def rows_read(spark):
    """Return a function that runs an action and counts the input records read by its tasks."""
    sc = spark.sparkContext

    def list_stages():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
        return sc._jsc.sc().statusStore().stageList([], False, False, no_quantiles, [])

    def count_input_records(action):
        spark.range(1).collect()
        baseline_stage_id = list_stages().head().stageId()
        record_count = 0
        action()
        stages_newest_first = list_stages().iterator()
        while (stage := stages_newest_first.next()).stageId() > baseline_stage_id:
            record_count += stage.inputRecords()
        return record_count

    return count_input_records


@pytest.fixture
def load_of(spark, tmp_path_factory):
    def make_parquet_batch(rows):
        path = tmp_path_factory.mktemp("load") / "rows.parquet"
        return read_raw_reviews(spark, write_rows(path, rows, schemas.RAW_REVIEWS))

    return make_parquet_batch


def resent(rows, **overrides):
    return [{**row, "ingested_at": utc(2030, 1, 1), **overrides} for row in rows]


def test_initial_merge_scans_batch_at_most_three_times(
    spark, tmp_path, load_of, rows_read
):
    store = FactStore(spark, str(tmp_path))
    assert SIZE <= rows_read(lambda: store.merge(load_of(REVIEWS))) <= 3 * SIZE
    assert store.table.read().count() == SIZE


def test_merge_avoids_redundant_scans_of_rewritten_files(
    spark, tmp_path, load_of, rows_read
):
    store = FactStore(spark, str(tmp_path))
    store.merge(load_of(REVIEWS))
    # One scan reads the keys to find the affected files; a second reads those files to rewrite them.
    assert rows_read(lambda: store.merge(load_of(resent(REVIEWS[:30])))) < 2.5 * SIZE
    assert store.table.read_written(2).count() == SIZE


def test_approximate_hot_keys_match_exact_hot_keys(spark):
    keys_df = spark.range(20_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 16 = 0 THEN -1 WHEN id % 3 = 0 THEN -2 WHEN id % 5 > 0 THEN id END AS key"
    )
    for exact in (True, False):
        assert set(HotKeys.of(keys_df, "key", exact).slices) == {-1, -2}
        assert HotKeys.of(keys_df.limit(0), "key", exact).slices == {}


def test_merge_deduplicates_keys_with_whitespace_and_delimiters(spark, tmp_path):
    later_ms = epoch_ms(2020, 1, 1)
    duplicates = [
        review(user_id=" U ", parent_asin=" P"),
        review(user_id="U", parent_asin="P", text=" Works  well"),
        review(user_id="A|B", parent_asin="C"),
        review(user_id=" A", parent_asin="B|C "),
        review(parent_asin="P|1", timestamp_ms=later_ms, title=None, text="x"),
        review(parent_asin="P", timestamp_ms=1, title=None, text=f"{later_ms}|x"),
    ]
    invalid = [
        review(**{name: None}) for name in ("user_id", "parent_asin", "timestamp_ms")
    ]
    rows = [
        *duplicates,
        *invalid,
        review(title=None, text=None),
        *make_sentiment_reviews(100),
    ]
    store = FactStore(spark, str(tmp_path))
    store.merge(raw_reviews(spark, rows))
    assert collect_values(store.table.read(), "source_row") == [
        2,
        4,
        6,
        *range(11, 111),
    ]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "keep_first, ratings", [(False, [1, 5, 5, 1]), (True, [5, 1, 5, 5])]
)
def test_merge_combines_ingestion_timestamps_of_duplicates(
    spark, tmp_path, keep_first, ratings
):
    early, middle, late = (utc(2024, month, 1) for month in (1, 2, 3))
    batches_by_rating = {
        5.0: [("A", 11, middle), ("B", 12, middle), ("C", 13, middle), ("D", 14, None)],
        3.0: [],
        1.0: [("A", 21, late), ("B", 2, early), ("C", 23, None), ("D", 24, late)] * 2,
    }
    store = FactStore(spark, str(tmp_path), keep_first=keep_first)
    for rating, batch in batches_by_rating.items():
        rows = [
            review(
                rating=rating,
                user_id=user_id,
                source_row=source_row,
                ingested_at=ingested_at,
            )
            for user_id, source_row, ingested_at in batch
        ]
        store.merge(raw_reviews(spark, rows))
    facts_df = store.table.read()
    assert collect_values(facts_df, "user_id", "rating") == list(zip("ABCD", ratings))
    assert collect_values(
        facts_df, "user_id", "first_ingested_at", "last_ingested_at"
    ) == [
        ("A", middle, late),
        ("B", early, middle),
        ("C", middle, middle),
        ("D", None, None) if keep_first else ("D", late, late),
    ]


def test_reingestion_deduplicates_review_id_stored_in_two_years(spark, tmp_path):
    later_ms = epoch_ms(2020, 1, 1)
    duplicates = [
        review(
            source_row=1, parent_asin="P|1", timestamp_ms=later_ms, title=None, text="x"
        ),
        review(
            source_row=2,
            parent_asin="P",
            timestamp_ms=1,
            title=None,
            text=f"{later_ms}|x",
        ),
    ]
    new_rows = [
        review(source_row=3, timestamp_ms=later_ms),
        review(source_row=4, timestamp_ms=1),
    ]
    store = FactStore(spark, str(tmp_path))
    for batch in (duplicates[:1], duplicates[1:], [*resent(duplicates), *new_rows]):
        store.merge(raw_reviews(spark, batch))
    assert collect_values(store.table.read(), "source_row") == [2, 3, 4]


def test_reconciliation_scans_facts_once(spark, tmp_path, rows_read):
    lake = IncrementalLake(
        spark, str(tmp_path), keep_first=True, gold_tables=[PRODUCT_MONTHLY]
    )
    products_df = dim_product(raw_products(spark, [product("P0")]))
    # The batch is in memory, so only the fact scans count: one to build Gold, one to reconcile it.
    assert (
        rows_read(lambda: lake.refresh(raw_reviews(spark, REVIEWS), products_df))
        < 2.5 * SIZE
    )


def test_refresh_report_counts_empty_duplicate_and_unmatched_reviews(spark, tmp_path):
    lake = IncrementalLake(
        spark, str(tmp_path), keep_first=True, gold_tables=[PRODUCT_MONTHLY]
    )
    products_df = dim_product(raw_products(spark, [product()]))

    def run_refresh(rows):
        report = lake.refresh(raw_reviews(spark, rows), products_df)
        fact_counts, _, monthly_counts = (
            tuple(entry.values())[1:] for entry in report["tables"]
        )
        return fact_counts, monthly_counts, report["unmatched_review_rows"]

    orphan = review(parent_asin="UNKNOWN", rating=1.0)
    first_batch = [
        orphan,
        orphan,
        review(parent_asin=None),
        review(text=None),
        review(),
    ]
    second_batch = [
        review(rating=2.0),
        *resent([orphan], rating=5.0),
        review(user_id="NEW"),
    ]
    assert run_refresh([]) == ((0, 0, 0, 0, 0), (0, 0, 0, 0, 0), 0)
    assert run_refresh(first_batch) == ((3, 0, 0, 3, 1), (1, 0, 0, 2, 0), 1)
    assert run_refresh(second_batch) == ((1, 1, 2, 4, 2), (0, 1, 0, 3, 1), 1)


def test_gold_is_not_published_when_reconciliation_fails(spark, tmp_path, monkeypatch):
    build_monthly = gold.product_monthly
    monkeypatch.setattr(
        gold, "product_monthly", lambda *tables: build_monthly(*tables).limit(0)
    )
    lake = IncrementalLake(spark, str(tmp_path), gold_tables=[PRODUCT_MONTHLY])
    with pytest.raises(ReconciliationError):
        lake.refresh(
            raw_reviews(spark, [review()]),
            dim_product(raw_products(spark, [product()])),
        )
    assert not any(lake.lake.versions().values())


@pytest.mark.parametrize(
    "table, step",
    [
        (PRODUCT_MONTHLY, "_restate_product_months"),
        (MODEL_TRAINING, "_restate_training"),
    ],
)
def test_restatement_scans_existing_reviews_once(
    spark, tmp_path, rows_read, table, step
):
    lake = IncrementalLake(spark, str(tmp_path), gold_tables=[table])
    rows = [
        review(user_id=f"U{n}", timestamp_ms=epoch_ms(2020 + n % 4, 1, 1))
        for n in range(SIZE)
    ]
    lake.refresh(
        raw_reviews(spark, rows), dim_product(raw_products(spark, [product()]))
    )
    restate = getattr(lake, step)
    results = []
    read_counts = []

    def restate_and_count_reads(*upserts):
        read_counts.append(rows_read(lambda: results.append(restate(*upserts))))
        return results[0]

    setattr(lake, step, restate_and_count_reads)
    repriced_df = dim_product(raw_products(spark, [product(price="20")]))
    lake.refresh(raw_reviews(spark, resent(rows[:20], helpful_vote=9)), repriced_df)
    assert read_counts[0] < 1.5 * SIZE


@pytest.mark.usefixtures("without_broadcasts")
def test_month_with_review_and_product_changes_is_restated_once(spark, tmp_path):
    old = [review(parent_asin=key, timestamp_ms=epoch_ms(2010, 1, 1)) for key in "ABCD"]
    stale = {**old[2], "rating": 2.0, "ingested_at": utc(2011, 1, 1)}
    new = [
        review(parent_asin=key, title=None) for key in ("A", "A", "B", "UNKNOWN", None)
    ]
    lake = IncrementalLake(spark, str(tmp_path))
    for review_rows, product_rows in (
        (old, [product(key) for key in "ABC"]),
        (
            [*resent(old[:2], rating=1.0), stale, *new],
            [product("A", price=None), product("D")],
        ),
    ):
        products_df = dim_product(raw_products(spark, [*product_rows, product(None)]))
        report = lake.refresh(raw_reviews(spark, review_rows), products_df)
    change_counts = [tuple(entry.values())[1:4] for entry in report["tables"]]
    assert change_counts == [(3, 2, 2), (1, 1, 2), (1, 1, 0), (3, 2, 1), (3, 2, 2)]
    for name, rebuilt_df in build_gold_tables(
        *read_silver(spark, str(tmp_path))
    ).items():
        assert_same_rows(
            collect_rows(lake.tables[name].read()), collect_rows(rebuilt_df)
        )
