"""Incremental Silver and Gold updates, one batch at a time, without rereading earlier raw data.

Changes are staged as new table versions and then published atomically, so a job that fails midway
leaves the previous state readable. Changes are also idempotent, so a failed batch can simply be
rerun.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    xxhash64,
)

from feedback_lake.errors import LakeError, ReconciliationError
from feedback_lake.functions.labels import is_low_rating
from feedback_lake.functions.numbers import total
from feedback_lake.jobs import Report
from feedback_lake.jobs.gold import (
    MODEL_TRAINING,
    PRODUCT_MONTHLY,
    RATING_MONTHLY,
    build_gold_tables,
)
from feedback_lake.jobs.silver import FACTS, PRODUCTS
from feedback_lake.operators.frames import as_dict, alias_columns, union_by_name
from feedback_lake.operators.joins import HotKeys, lookup_join
from feedback_lake.operators.scratch import frees_its_scratch, materialize
from feedback_lake.plans import gold, products, quality, reviews
from feedback_lake.plans.reviews import DEFAULT_CATEGORY
from feedback_lake.schemas import DIM_PRODUCT, FACT_PARTITIONS
from feedback_lake.session import run_concurrently
from feedback_lake.sources.catalog import Namespace, sql_in_predicate
from feedback_lake.sources.jsonl import parse_products, filter_well_formed
from feedback_lake.sources.lines import read_lines
from feedback_lake.sources.tables import read_raw_reviews
from feedback_lake.sources.upserts import (
    MergePolicy,
    UpsertResult,
    stage_upsert,
    stage_overwrite,
)
from feedback_lake.sources.versions import Lake, VersionedTable, Versions, read_current

_INGESTION_TIME_COLUMNS = ("first_ingested_at", "last_ingested_at")
_DERIVED_COLUMNS = ("review_text", "review_month", "values_hash", *FACT_PARTITIONS)
# Columns that can differ between duplicates of the same review.
_MUTABLE_COLUMNS = (
    "rating",
    "title_clean",
    "text_clean",
    "asin",
    "helpful_vote",
    "verified_purchase",
)

_GOLD_PARTITIONS = {
    RATING_MONTHLY: (),
    PRODUCT_MONTHLY: ("review_year",),
    MODEL_TRAINING: ("split_name", "review_year"),
}


class FactStore:
    """A fact table that supports merging batches in any order.

    Deduplication keeps the most recently ingested record, so updated ratings and votes take
    effect. With `keep_first` it keeps the lowest `source_row` instead, as in a full rebuild. Facts
    that were published rather than merged have no ingestion time, so any match replaces them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        category: str = DEFAULT_CATEGORY,
        keep_first: bool = False,
    ):
        self.table = VersionedTable(spark, root, FACT_PARTITIONS)
        self.category = category
        self.keep_first = keep_first

    def merge(self, batch_df: DataFrame) -> UpsertResult:
        """Merge raw reviews and commit. Only files containing a re-sent review are rewritten."""
        upsert = self.stage(batch_df)
        self.table.commit(upsert.version)
        return upsert

    def stage(self, batch_df: DataFrame) -> UpsertResult:
        """Write the merged table as an uncommitted version."""
        old_priority = self._preference("old.")
        new_priority = self._preference("new.")
        update_condition = (
            f"{new_priority} > {old_priority}"
            " OR old.source_row IS NULL"
            " OR new.first_ingested_at < old.first_ingested_at"
            " OR new.last_ingested_at > old.last_ingested_at"
        )
        merge_policy = MergePolicy(
            offered_wins=f"{new_priority} >= {old_priority} OR ({old_priority}) IS NULL",
            columns={
                "first_ingested_at": "least(old.first_ingested_at, new.first_ingested_at)",
                "last_ingested_at": "greatest(old.last_ingested_at, new.last_ingested_at)",
            },
            reduce=self._winners,
        )
        compare_cols = ["source_row", "values_hash", *_INGESTION_TIME_COLUMNS]
        source_df = self._winners_by_time(batch_df)
        return stage_upsert(
            self.table,
            source_df,
            ["review_id"],
            compare_cols,
            update_condition,
            merge_policy,
            grouped=True,
        )

    def _winners_by_time(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate a batch and range-partition it by review timestamp.

        Duplicates share a timestamp, so a single shuffle both co-locates them and sets the file
        layout. Text is cleaned after the shuffle, because Spark evaluates the upstream plan an
        extra time to sample range bounds. Only rows with a skewed timestamp, which would overload
        a task, are deduplicated beforehand.
        """

        def prepare_facts(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
            ingestion_cols = dict.fromkeys(_INGESTION_TIME_COLUMNS, col("ingested_at"))
            return self._as_stored(
                reviews.clean(raw_df).withColumns(ingestion_cols), *extra_cols
            )

        dedup_keys = reviews.dedup_keys()
        batch_df = batch_df.withColumns(dedup_keys)
        is_hot_key = col("_instant").isin(
            list(HotKeys.of(batch_df, "_instant", exact=False).slices)
        )
        partitioned_df = batch_df.filter(~is_hot_key).repartitionByRange(*dedup_keys)
        return union_by_name(
            self._winners(
                prepare_facts(partitioned_df, *dedup_keys), [*dedup_keys, "review_id"]
            ),
            self._winners(
                prepare_facts(batch_df.filter(is_hot_key))
            ).repartitionByRange("review_ts", "review_id"),
        )

    def _winners(
        self, df: DataFrame, keys: Sequence[str] = ("review_id",)
    ) -> DataFrame:
        payload = struct(
            *df.drop(*keys, *_INGESTION_TIME_COLUMNS, *_DERIVED_COLUMNS).columns
        )
        deduped_df = df.groupBy(*keys).agg(
            *alias_columns(
                winner=max_by(payload, expr(self._preference())),
                first_ingested_at=F.min("first_ingested_at"),
                last_ingested_at=F.max("last_ingested_at"),
            )
        )
        return self._as_stored(
            deduped_df.select(*keys, "winner.*", *_INGESTION_TIME_COLUMNS)
        )

    def _preference(self, prefix: str = "") -> str:
        if self.keep_first:
            return f"~{prefix}source_row"
        return f"struct({prefix}last_ingested_at, {prefix}source_row)"

    def _as_stored(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        facts_df = reviews.as_facts(
            rows, self.category, "source_row", *_INGESTION_TIME_COLUMNS, *extra_cols
        )
        return facts_df.withColumn(
            "values_hash", xxhash64(*_MUTABLE_COLUMNS, *map(isnull, _MUTABLE_COLUMNS))
        )


class IncrementalLake:
    """The fact and product tables of one category, with Gold tables kept in sync.

    Gold rows are recomputed from deduplicated facts rather than incremented, so re-sent reviews
    and replayed batches are never double-counted. Gold is fully built on the first run, and
    rebuilt if another job has changed Silver since the last refresh.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        category: str = DEFAULT_CATEGORY,
        keep_first: bool = False,
        gold_tables: Sequence[str] = tuple(_GOLD_PARTITIONS),
    ):
        self.lake = Lake(spark, root)
        partition_cols = {PRODUCTS: (), FACTS: FACT_PARTITIONS}
        partition_cols |= {name: _GOLD_PARTITIONS[name] for name in gold_tables}
        self.tables = {
            name: self.lake.member(name, cols) for name, cols in partition_cols.items()
        }
        self._facts = FactStore(
            spark, str(self.tables[FACTS].root), category, keep_first
        )
        self._gold_tables = gold_tables

    def refresh(self, batch_df: DataFrame, products_df: DataFrame) -> Report:
        """Upsert reviews and products, recompute affected Gold rows, then reconcile and publish."""
        spark = self.lake.spark
        fact_upsert, product_upsert = run_concurrently(
            spark,
            lambda: self._facts.stage(batch_df),
            lambda: stage_upsert(self.tables[PRODUCTS], products_df, ["parent_asin"]),
        )
        steps = {
            RATING_MONTHLY: partial(self._restate_months, fact_upsert),
            PRODUCT_MONTHLY: partial(
                self._restate_product_months, fact_upsert, product_upsert
            ),
            MODEL_TRAINING: partial(self._restate_training, fact_upsert),
        }
        if not self._gold_is_in_step():
            steps = {
                name: partial(self._build, name, fact_upsert, product_upsert)
                for name in steps
            }
        gold_upserts = run_concurrently(
            spark, *[steps[name] for name in self._gold_tables]
        )
        staged = {
            FACTS: fact_upsert,
            PRODUCTS: product_upsert,
            **dict(zip(self._gold_tables, gold_upserts)),
        }
        report = self._reconcile(staged)
        versions = {name: upsert.version for name, upsert in staged.items()}
        self.lake.publish(versions, refreshed=versions, report=report)
        return report

    def _gold_is_in_step(self) -> bool:
        """Return whether every table's data is unchanged since the last refresh."""
        refreshed = self.lake.states.manifest().get("refreshed", {})
        last_changed = {
            name: table.last_change() for name, table in self.tables.items()
        }
        return all(
            name in refreshed and last_changed[name] <= refreshed[name]
            for name in last_changed
        )

    def _staged_facts(
        self, fact_upsert: UpsertResult, years: Sequence[int] | None = None
    ) -> DataFrame:
        category = self._facts.category
        partitions = None if years is None else [(category, year) for year in years]
        return reviews.filter_category(
            self.tables[FACTS].read(fact_upsert.version, partitions), category
        )

    def _build(
        self, name: str, fact_upsert: UpsertResult, product_upsert: UpsertResult
    ) -> UpsertResult:
        gold_dfs = build_gold_tables(
            self._staged_facts(fact_upsert),
            self.tables[PRODUCTS].read(product_upsert.version),
        )
        # Training rows are read directly from the fact files, so they are already grouped by year.
        return stage_overwrite(
            self.tables[name], gold_dfs[name], grouped=name == MODEL_TRAINING
        )

    def _restate_months(self, fact_upsert: UpsertResult) -> UpsertResult:
        year_by_month = dict(
            fact_upsert.touched.select("review_month", "review_year")
            .distinct()
            .collect()
        )
        facts_df = self._staged_facts(fact_upsert, [*year_by_month.values()]).filter(
            sql_in_predicate("review_month", year_by_month)
        )
        table = self.tables[RATING_MONTHLY]
        return stage_upsert(table, gold.rating_monthly(facts_df), ["review_month"])

    def _restate_product_months(
        self, fact_upsert: UpsertResult, product_upsert: UpsertResult
    ) -> UpsertResult:
        """Recompute product-months with new or changed facts, or a new or changed product."""
        keys = ["parent_asin", "review_month", "review_year"]
        changed_products_df = materialize(product_upsert.touched.select("parent_asin"))
        affected_keys_df, history_dfs = fact_upsert.touched.select(*keys).distinct(), []
        if not changed_products_df.isEmpty():
            all_facts_df = self._staged_facts(fact_upsert)
            history_dfs.append(
                lookup_join(
                    all_facts_df,
                    changed_products_df,
                    ["parent_asin"],
                    "left_semi",
                    stored=True,
                )
            )
            affected_keys_df = affected_keys_df.join(
                changed_products_df, "parent_asin", "left_anti"
            )
        # The remaining product-months fall in the batch's years, so read only those partitions.
        affected_keys_df = materialize(affected_keys_df)
        years = [
            row.review_year
            for row in affected_keys_df.select("review_year").distinct().collect()
        ]
        pruned_df = self._staged_facts(fact_upsert, years)
        facts_df = union_by_name(
            *history_dfs,
            lookup_join(pruned_df, affected_keys_df, keys, "left_semi", stored=True),
        )
        monthly_df = gold.product_monthly(
            facts_df, self.tables[PRODUCTS].read(product_upsert.version)
        )
        return stage_upsert(self.tables[PRODUCT_MONTHLY], monthly_df, keys)

    def _restate_training(self, fact_upsert: UpsertResult) -> UpsertResult:
        training_df = gold.model_training(fact_upsert.taken)
        return stage_upsert(
            self.tables[MODEL_TRAINING], training_df, ["review_id"], compared=["rating"]
        )

    def _reconcile(self, staged: Mapping[str, UpsertResult]) -> Report:
        """Report change and review counts per staged table; raise if Gold does not match Silver."""
        spark = self.lake.spark
        staged_dfs = {
            name: self.tables[name].read(upsert.version)
            for name, upsert in staged.items()
        }
        facts_df = reviews.filter_category(staged_dfs.pop(FACTS), self._facts.category)
        coverage_df = quality.join_coverage(
            facts_df, staged_dfs[PRODUCTS], low_rows=is_low_rating()
        )
        coverage, *table_totals = run_concurrently(
            spark,
            partial(as_dict, coverage_df),
            *[partial(_compute_totals, df) for df in staged_dfs.values()],
        )
        totals = dict(zip(staged_dfs, table_totals))
        totals[FACTS] = (
            coverage["review_rows"],
            coverage["review_rows"],
            coverage["low_rows"],
        )
        table_reports = run_concurrently(
            spark,
            *[
                partial(_build_upsert_report, name, staged[name], totals[name])
                for name in staged
            ],
        )
        expected = dict.fromkeys(staged, coverage["review_rows"])
        expected |= {PRODUCTS: None, PRODUCT_MONTHLY: coverage["matched_review_rows"]}
        if any(
            report["review_total"] != expected[report["table_name"]]
            for report in table_reports
        ):
            raise ReconciliationError(
                f"Gold does not reconcile with Silver: {table_reports}"
            )
        return {
            "tables": table_reports,
            "unmatched_review_rows": coverage["unmatched_review_rows"],
        }


def _compute_totals(rows: DataFrame) -> Sequence[int | None]:
    """Return a table's row count and, where applicable, its review and low-rating totals."""
    if "rating" in rows.columns:
        agg_exprs = count("*"), count_if(is_low_rating())
    elif "review_count" in rows.columns:
        agg_exprs = total("review_count"), total("low_rating_count")
    else:
        agg_exprs = lit(None), lit(None)
    return rows.agg(count("*"), *agg_exprs).first()


def _build_upsert_report(
    name: str, upsert: UpsertResult, totals: Sequence[int | None]
) -> Report:
    row_count, review_total, low_rating_total = totals
    inserted = (
        row_count if upsert.whole else upsert.touched.count() - upsert.changed_rows
    )
    updated = upsert.changed_rows
    if updated and name == FACTS:
        # A duplicate that only changes the ingestion timestamps does not count as an update.
        updated = upsert.changes.filter(
            "old.values_hash IS DISTINCT FROM new.values_hash"
        ).count()
    return {
        "table_name": name,
        "inserted_rows": inserted,
        "updated_rows": updated,
        "unchanged_rows": row_count - inserted - updated,
        "review_total": review_total,
        "low_rating_total": low_rating_total,
    }


def upsert_products(table: VersionedTable, updates_df: DataFrame) -> DataFrame:
    """Upsert full product rows and return the new table with each row's change type."""
    existing_df = table.read_or_empty(DIM_PRODUCT)
    updates_df = materialize(updates_df)
    table.commit(stage_upsert(table, updates_df, ["parent_asin"]).version)
    return products.upserted(existing_df, updates_df)


def _read_products(spark: SparkSession, metadata_path: str) -> DataFrame:
    return products.dim_product(
        filter_well_formed(parse_products(read_lines(spark, metadata_path)))
    )


@frees_its_scratch
def merge_reviews(
    spark: SparkSession,
    load_path: str,
    table_root: str,
    category: str = DEFAULT_CATEGORY,
) -> Report:
    """Merge a Parquet batch of raw reviews into a versioned fact table, keeping the latest."""
    upsert = FactStore(spark, table_root, category).merge(
        read_raw_reviews(spark, load_path)
    )
    resent_count = upsert.changes.count()
    return {
        "version": upsert.version,
        "new": upsert.touched.count() - resent_count,
        "resent": resent_count,
    }


@frees_its_scratch
def merge_products(spark: SparkSession, metadata_path: str, table_root: str) -> Report:
    """Upsert product metadata from JSONL into a versioned product dimension."""
    table = VersionedTable(spark, table_root)
    changes_df = upsert_products(table, _read_products(spark, metadata_path))
    return {
        "version": table.latest(),
        **dict(changes_df.groupBy("change_type").count().collect()),
    }


@frees_its_scratch
def refresh_product_monthly(
    spark: SparkSession,
    load_path: str,
    products_path: str,
    root: str,
    category: str = DEFAULT_CATEGORY,
) -> Report:
    """Recompute the product-months affected by a batch of raw reviews or by dimension changes.

    Deduplication keeps the first record per review, so the result matches a full rebuild.
    """
    lake = IncrementalLake(
        spark, root, category, keep_first=True, gold_tables=[PRODUCT_MONTHLY]
    )
    products_df = read_current(spark, products_path, DIM_PRODUCT)
    return lake.refresh(read_raw_reviews(spark, load_path), products_df)


@frees_its_scratch
def refresh_lake(
    spark: SparkSession,
    load_path: str,
    metadata_path: str,
    lake_root: str,
    namespace: str,
    category: str = DEFAULT_CATEGORY,
) -> Report:
    """Refresh Silver and all three Gold tables with new reviews and product metadata.

    Reviews are read from Parquet and metadata from JSONL. The report lists the changes to each
    table and the number of facts that still have no matching product.
    """
    incremental_lake = IncrementalLake(spark, lake_root, category)
    incremental_lake.lake.register(Namespace(spark, namespace, lake_root))
    products_df = _read_products(spark, metadata_path)
    return incremental_lake.refresh(read_raw_reviews(spark, load_path), products_df)


def compact_table(
    spark: SparkSession, table_root: str, max_versions: int = 16
) -> Report:
    """Compact the partitions of a versioned table that are fragmented by many small batches."""
    partition_cols = Versions(spark, table_root).manifest().get("partition_by")
    if partition_cols is None:
        raise LakeError(f"{table_root} is not a versioned table")
    table = VersionedTable(spark, table_root, partition_cols)
    return {
        "compacted_partitions": table.compact(max_versions),
        "version": table.latest(),
    }
