"""Incremental loads are idempotent, order-independent and safe to retry after interruption."""

import pytest
from pyspark.sql import DataFrameWriter

from feedback_lake import schemas
from feedback_lake.errors import LakeError
from feedback_lake.jobs import gold as gold_job
from feedback_lake.jobs import incremental, reports, silver, training_sets
from feedback_lake.jobs.incremental import FactStore, IncrementalLake
from feedback_lake.jobs.training_sets import TrainingSets
from feedback_lake.plans import gold
from feedback_lake.plans.products import dim_product
from feedback_lake.plans.reviews import fact_review
from feedback_lake.sources.versions import Lake, VersionedTable
from tests.builders import (
    epoch_ms,
    with_source_rows,
    product,
    product_line,
    raw_products,
    raw_reviews,
    review,
    make_sentiment_reviews,
    utc,
    write_jsonl,
    write_rows,
)
from tests.comparison import assert_same_rows, collect_rows, collect_values

EARLY_REVIEWS = [
    review(source_row=5, rating=5.0, ingested_at=utc(2023, 11, 15)),
    review(source_row=6, timestamp_ms=epoch_ms(2010, 1, 1)),
    review(source_row=7, timestamp_ms=epoch_ms(2023, 1, 1)),
]
LATE_REVIEWS = [
    review(source_row=1, rating=2.0, ingested_at=utc(2024, 1, 1)),
    review(
        source_row=2, rating=3.0, verified_purchase=None, ingested_at=utc(2024, 1, 1)
    ),
    review(source_row=3, rating=9.0, ingested_at=utc(2025, 1, 1)),
]


def stop(*_, **__):
    raise KeyboardInterrupt


def test_merge_keeps_latest_record_regardless_of_load_order(spark, tmp_path):
    results = []
    for name, batches in {
        "forward": [EARLY_REVIEWS, LATE_REVIEWS],
        "backward": [LATE_REVIEWS, [], EARLY_REVIEWS, LATE_REVIEWS],
    }.items():
        store = FactStore(spark, str(tmp_path / name))
        for batch in batches:
            store.merge(raw_reviews(spark, batch))
        results.append(collect_rows(store.table.read(), "review_ts"))
    assert results[0] == results[1]
    updated_row = results[0][-1]
    assert (updated_row["rating"], updated_row["verified_purchase"]) == (3, None)
    assert (updated_row["first_ingested_at"], updated_row["last_ingested_at"]) == (
        utc(2023, 11, 15),
        utc(2024, 1, 1),
    )
    assert set(schemas.FACT_REVIEW.names) < set(updated_row)


def test_interrupted_merge_leaves_table_unchanged_and_retry_succeeds(spark, tmp_path):
    root = str(tmp_path / "facts")
    store = FactStore(spark, root)
    store.merge(raw_reviews(spark, EARLY_REVIEWS))
    store.table.publish = stop
    with pytest.raises(KeyboardInterrupt):
        store.merge(raw_reviews(spark, LATE_REVIEWS))
    assert collect_values(store.table.read(), "rating") == [5, 5, 5]

    reviews_path = write_rows(
        tmp_path / "load.parquet", LATE_REVIEWS, schemas.RAW_REVIEWS
    )
    assert incremental.merge_reviews(spark, reviews_path, root) == {
        "version": 3,
        "new": 0,
        "resent": 1,
    }
    assert collect_values(store.table.read(), "rating") == [3, 5, 5]
    assert (
        len(list(tmp_path.glob("facts/*/category=Electronics/review_year=2010"))) == 1
    )


def test_inserts_rewrite_no_files_and_updates_rewrite_only_affected_files(
    spark, tmp_path
):
    store = FactStore(spark, str(tmp_path), "Home & Garden")
    new_review = review(source_row=8, user_id="NEW")
    batches = [
        EARLY_REVIEWS,
        [new_review],
        [{**new_review, "source_row": 9, "rating": 1.0}],
    ]
    versions = [
        store.merge(raw_reviews(spark, batch)).version for batch in [*batches, *batches]
    ]
    assert versions == [1, 2, 3, 3, 3, 3]
    assert [store.table.read_written(version).count() for version in (1, 2, 3)] == [
        3,
        1,
        1,
    ]
    merged_rows = collect_rows(store.table.read(), "source_row")
    assert {row["source_row"]: row["rating"] for row in merged_rows} == {
        5: 5,
        6: 5,
        7: 5,
        9: 1,
    }

    assert (
        incremental.compact_table(spark, str(tmp_path), 2)["compacted_partitions"] == 1
    )
    assert collect_rows(store.table.read(), "source_row") == merged_rows
    assert store.table.manifest()["retired"] == []


def test_refresh_does_not_shuffle_already_partitioned_text(
    spark, tmp_path, monkeypatch, capsys
):
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        if path.split("/")[-2] in (silver.FACTS, gold_job.MODEL_TRAINING):
            writer._df.explain()
            plans["/".join(path.split("/")[-2:])] = capsys.readouterr().out
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    lake = IncrementalLake(spark, str(tmp_path), gold_tables=[gold_job.MODEL_TRAINING])
    for batch in (EARLY_REVIEWS, LATE_REVIEWS):
        lake.refresh(
            raw_reviews(spark, batch), dim_product(raw_products(spark, [product()]))
        )
    assert "REBALANCE" not in plans["fact_review/version=1"]
    assert "Exchange" not in plans["model_training/version=1"]
    for name in (silver.FACTS, gold_job.MODEL_TRAINING):
        assert "Exchange" not in plans[f"{name}/version=2"].partition("Union")[0]
        assert collect_values(lake.tables[name].read(), "rating") == [3, 5, 5]


@pytest.mark.usefixtures("without_broadcasts")
def test_merge_deduplicates_hot_keys_and_id_collisions_across_timestamps(
    spark, tmp_path
):
    # Synthetic ID collision: the key fields of both rows concatenate to "USER1|P|1|2|x".
    colliding_rows = [
        review(parent_asin="P|1", timestamp_ms=2, title=None, text="x"),
        review(parent_asin="P", timestamp_ms=1, title=None, text="2|x"),
    ]
    rows = [*colliding_rows, *[review()] * 100, *make_sentiment_reviews(100) * 2]
    store = FactStore(spark, str(tmp_path))
    store.merge(raw_reviews(spark, rows))
    assert collect_values(store.table.read(), "source_row") == [
        2,
        102,
        *range(203, 303),
    ]


def test_checks_and_exports_count_merged_rows_once(spark, tmp_path):
    root = str(tmp_path / "silver")
    original_rows = with_source_rows(make_sentiment_reviews(150))
    updated_rows = [
        {**row, "helpful_vote": 99, "ingested_at": utc(2030, 1, 1)}
        for row in original_rows[:100]
    ]
    for batch_index, rows in enumerate([original_rows[50:], updated_rows]):
        reviews_path = write_rows(
            tmp_path / f"{batch_index}.parquet", rows, schemas.RAW_REVIEWS
        )
        incremental.merge_reviews(spark, reviews_path, f"{root}/fact_review")
        lines = [
            product_line(f"P{n}", price=str(batch_index))
            for n in range(20 + 10 * batch_index)
        ]
        products_path = write_jsonl(tmp_path / str(batch_index) / "a.jsonl", lines)
        incremental.merge_products(spark, products_path, f"{root}/dim_product")
        if not batch_index:
            silver.register_silver(spark, root, "merged")

    silver_report = silver.check_silver(spark, root)
    assert list(silver_report["fact_integrity"].values())[:2] == [150, 150]
    assert list(silver_report["product_integrity"].values())[:2] == [30, 30]
    assert spark.table("merged.fact_review").count() == 150
    assert spark.table("merged.dim_product").count() == 30
    gold_report = gold_job.silver_to_gold(spark, root, str(tmp_path / "gold"), "merged")
    assert gold_report["product_aggregate_review_rows"] == 150
    assert (
        reports.export_analysis(spark, root, str(tmp_path / "export"))["review_count"]
        == 150
    )


def test_refresh_interrupted_before_publish_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    products_df = dim_product(raw_products(spark, [product()]))
    root = str(tmp_path)
    products_df.write.parquet(f"{root}/products")
    early_path, late_path = (
        write_rows(tmp_path / f"{batch_index}.parquet", rows, schemas.RAW_REVIEWS)
        for batch_index, rows in enumerate([EARLY_REVIEWS, LATE_REVIEWS])
    )
    incremental.refresh_product_monthly(spark, early_path, f"{root}/products", root)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Lake, "publish", stop)
        incremental.refresh_product_monthly(spark, late_path, f"{root}/products", root)
    assert collect_values(silver.read_silver(spark, root)[0], "rating") == [5, 5, 5]

    rebuilt_df = gold.product_monthly(
        fact_review(raw_reviews(spark, EARLY_REVIEWS + LATE_REVIEWS)), products_df
    )
    for _ in range(2):
        incremental.refresh_product_monthly(spark, late_path, f"{root}/products", root)
        stored_df = VersionedTable(spark, f"{root}/agg_product_monthly").read()
        assert_same_rows(collect_rows(stored_df), collect_rows(rebuilt_df))


@pytest.mark.usefixtures("without_broadcasts")
def test_gold_matches_full_rebuild_after_late_arriving_product_and_price_update(
    spark, tmp_path
):
    root = str(tmp_path / "lake")
    rows = [review(parent_asin=key, timestamp_ms=epoch_ms(2010, 1, 1)) for key in "ABC"]
    initial_products_df = dim_product(raw_products(spark, [product("A"), product("C")]))
    initial_report = IncrementalLake(spark, root).refresh(
        raw_reviews(spark, rows), initial_products_df
    )
    assert initial_report["unmatched_review_rows"] == 1

    reviews_path = write_rows(
        tmp_path / "load",
        with_source_rows([review(parent_asin="A")]),
        schemas.RAW_REVIEWS,
    )
    lines = [product_line("A", price="20"), product_line("B")]
    products_path = write_jsonl(tmp_path / "in" / "a.jsonl", lines)
    report = incremental.refresh_lake(
        spark, reviews_path, products_path, root, "refreshed"
    )
    assert [tuple(entry.values())[:4] for entry in report["tables"]] == [
        ("fact_review", 1, 0, 3),
        ("dim_product", 1, 1, 1),
        ("agg_rating_monthly", 1, 0, 1),
        ("agg_product_monthly", 2, 1, 1),
        ("model_training", 1, 0, 3),
    ]
    for name, rebuilt_df in gold_job.build_gold_tables(
        *silver.read_silver(spark, root)
    ).items():
        assert_same_rows(
            collect_rows(spark.table(f"refreshed.{name}")), collect_rows(rebuilt_df)
        )
    versions = Lake(spark, root).versions()
    incremental.refresh_lake(spark, reviews_path, products_path, root, "refreshed")
    assert Lake(spark, root).versions() == versions


def test_merges_into_published_facts_propagate_to_gold_on_refresh(spark, tmp_path):
    root = str(tmp_path)
    products_df = dim_product(raw_products(spark, [product()]))
    silver.publish_silver(
        fact_review(raw_reviews(spark, EARLY_REVIEWS)), products_df, root
    )
    lake = IncrementalLake(spark, root, gold_tables=[gold_job.RATING_MONTHLY])
    lake.refresh(raw_reviews(spark, []), products_df)
    FactStore(spark, f"{root}/fact_review").merge(raw_reviews(spark, LATE_REVIEWS))
    silver.publish_silver(
        fact_review(raw_reviews(spark, LATE_REVIEWS)), products_df, root, "Books"
    )
    lake.refresh(raw_reviews(spark, EARLY_REVIEWS[:1]), products_df)

    facts_df, _ = silver.read_silver(spark, root)
    assert collect_values(facts_df, "rating") == [2, 3, 5, 5]
    assert collect_values(
        lake.tables[gold_job.RATING_MONTHLY].read(), "average_rating"
    ) == [3, 5, 5]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "products")
    initial_path = write_jsonl(
        tmp_path / "first" / "a.jsonl", [product_line("A"), product_line("B")]
    )
    lines = [product_line("B", store=None), product_line("B"), product_line("C")]
    updates_path = write_jsonl(tmp_path / "second" / "a.jsonl", lines)
    incremental.merge_products(spark, initial_path, root)
    snapshot_df = VersionedTable(spark, root).read()
    merge_reports = [
        incremental.merge_products(spark, updates_path, root) for _ in range(2)
    ]
    assert merge_reports == [
        {"version": 2, "kept": 1, "updated": 1, "inserted": 1},
        {"version": 2, "kept": 1, "unchanged": 2},
    ]
    stores = collect_values(VersionedTable(spark, root).read(), "parent_asin", "store")
    assert stores == [("A", "Shop"), ("B", None), ("C", "Shop")]
    assert collect_values(snapshot_df, "store") == ["Shop", "Shop"]


def test_training_set_versions_are_immutable_and_can_be_restored(spark, tmp_path):
    root = str(tmp_path / "sets")
    facts_path = str(tmp_path / "facts")
    FactStore(spark, facts_path).merge(raw_reviews(spark, EARLY_REVIEWS))
    v1_manifest = training_sets.version_training_set(spark, facts_path, root)
    v1_files = {
        path: path.read_bytes() for path in tmp_path.glob("sets/version=1/**/*.*")
    }
    FactStore(spark, facts_path).merge(raw_reviews(spark, LATE_REVIEWS))
    v2_manifest = training_sets.version_training_set(spark, facts_path, root)
    assert v2_manifest["splits"][0]["added_rows"] == 0
    assert (
        v2_manifest["splits"][0]["content_digest"]
        != v1_manifest["splits"][0]["content_digest"]
    )
    assert collect_values(TrainingSets(spark, root).read(), "rating") == [3, 5, 5]

    assert training_sets.restore_training_set(spark, root, 1) == v1_manifest
    assert collect_values(TrainingSets(spark, root).read(), "rating") == [5, 5, 5]
    assert v1_files and v1_files == {path: path.read_bytes() for path in v1_files}
    with pytest.raises(LakeError, match="no version 3"):
        training_sets.restore_training_set(spark, root, 3)
