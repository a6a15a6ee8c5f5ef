"""Copy-on-write upserts into versioned tables, with cost that scales with the affected rows.

Only a narrow projection of the target rows is compared. New keys are appended, and an existing
file is rewritten only if it contains a changed key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from feedback_lake.operators.frames import union_by_name
from feedback_lake.operators.joins import fits_broadcast
from feedback_lake.operators.scratch import materialize
from feedback_lake.sources.catalog import sql_in_predicate
from feedback_lake.sources.sinks import rebalance_for_write
from feedback_lake.sources.versions import FILE_COLUMN, VersionedTable


@dataclass(frozen=True)
class UpsertResult:
    """A staged version and the changes that produced it.

    `touched` holds the source rows that were new or triggered an update. `changes` holds the
    updated keys, with their compared columns before and after in the `old` and `new` structs, and
    `changed_rows` is their count. `taken` holds the source rows that were applied to the table, as
    written. If `whole` is true, the version is a full overwrite and `taken` is the entire table.
    """

    version: int
    touched: DataFrame
    changes: DataFrame
    taken: DataFrame
    changed_rows: int = 0
    whole: bool = False


@dataclass(frozen=True)
class MergePolicy:
    """Rules for merging the source and target rows of a changed key.

    The source row is kept if `offered_wins` is true, otherwise the target row. `columns` defines
    the updates applied to the kept row. Both use SQL expressions over the compared columns in the
    `old` and `new` structs. If any source key has duplicates in the target, `reduce` is used
    instead to merge the rows of each changed key into one.
    """

    offered_wins: str
    columns: Mapping[str, str]
    reduce: Callable[[DataFrame], DataFrame]

    def outcomes(self, matched_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each matched key's new values and whether its target row is replaced."""
        return matched_df.selectExpr(
            *keys,
            f"(changes AND ({self.offered_wins})) IS TRUE AS _replaced",
            *[
                f"if(changes, {sql}, NULL) AS _new_{name}"
                for name, sql in self.columns.items()
            ],
        )

    def applied(
        self, df: DataFrame, outcomes_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Apply the column updates and add `_replaced`, which is null for unmatched keys."""
        updates = {name: coalesce(f"_new_{name}", name) for name in self.columns}
        return df.join(outcomes_df, list(keys), "left").withColumns(updates)


def stage_overwrite(
    table: VersionedTable, df: DataFrame, grouped: bool = False
) -> UpsertResult:
    """Stage `df` as a full overwrite of the table, treating every row as an insert."""
    version = table.stage(df, grouped=grouped)
    written_df = table.read(version)
    empty_changes_df = written_df.selectExpr(
        "*", "struct(*) AS old", "struct(*) AS new"
    ).limit(0)
    return UpsertResult(version, written_df, empty_changes_df, written_df, whole=True)


def stage_upsert(
    table: VersionedTable,
    source_df: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str] | None = None,
    changes_if: str = "old <> new",
    merge_policy: MergePolicy | None = None,
    grouped: bool = False,
) -> UpsertResult:
    """Stage an upsert of `source_df`, which must have one row per key, into `table`.

    A key must never move between partitions. `merge_policy` controls how the source and target
    rows of a changed key are merged; by default the source row replaces the target row. No version
    is written if there are no inserts or updates. Columns missing from the target are treated as
    null. An initial load that is already clustered by partition (`grouped`) skips the shuffle.
    """
    keys = list(keys)
    compared_struct = struct(*(compared or source_df.drop(*keys).columns))
    if not (latest_version := table.latest()):
        return stage_overwrite(table, source_df, grouped)

    source_df = materialize(source_df)
    partition_counts = source_df.groupBy(*table.partition_by).count().collect()
    target_df = table.read_with_files(
        latest_version, only=[row[:-1] for row in partition_counts]
    )
    new_fields = [
        field for field in source_df.schema if field.name not in target_df.columns
    ]
    target_df = target_df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in new_fields}
    )
    matched_df = materialize(
        target_df.select(*keys, FILE_COLUMN, compared_struct.alias("old"))
        .join(source_df.select(*keys, compared_struct.alias("new")), keys)
        .withColumn("changes", expr(changes_if))
    )
    changed_files_expr = collect_set(when(col("changes"), col(FILE_COLUMN)))
    has_duplicates_expr = (
        count("*") > count_distinct(*keys) if merge_policy else lit(False)
    )
    summary_df = matched_df.agg(
        count("*"), count_if("changes"), changed_files_expr, has_duplicates_expr
    )
    matched_count, changed_count, changed_files, has_duplicates = summary_df.first()
    changes_df = matched_df.filter("changes").select(*keys, "old", "new")
    upserts_df = source_df.join(
        matched_df.filter("NOT changes"), keys, "left_anti"
    ).select(*source_df.columns)
    if not changed_files and matched_count == sum(
        row["count"] for row in partition_counts
    ):
        return UpsertResult(
            latest_version, upserts_df.limit(0), changes_df, source_df.limit(0)
        )

    rewrite_df = target_df.filter(sql_in_predicate(FILE_COLUMN, changed_files)).drop(
        FILE_COLUMN
    )
    changed_keys_df = changes_df.select(*keys)
    can_broadcast = fits_broadcast(changed_keys_df)
    lookup_df = (
        merge_policy.outcomes(matched_df, keys)
        if merge_policy and not has_duplicates
        else changed_keys_df
    )
    if can_broadcast:
        lookup_df = broadcast(lookup_df)
    if has_duplicates:
        merged_df = merge_policy.reduce(
            union_by_name(rewrite_df, source_df).join(lookup_df, keys, "left_semi")
        )
        applied_df = union_by_name(
            source_df.join(matched_df, keys, "left_anti"), merged_df
        )
        retained_df = rewrite_df.join(lookup_df, keys, "left_anti")
    elif merge_policy:
        applied_df = merge_policy.applied(source_df, lookup_df, keys).filter(
            "_replaced IS NOT FALSE"
        )
        retained_df = merge_policy.applied(rewrite_df, lookup_df, keys).filter(
            "_replaced IS NOT TRUE"
        )
    else:
        applied_df = upserts_df
        retained_df = rewrite_df.join(lookup_df, keys, "left_anti")
    # For small change sets, copy the retained rows of rewritten files without shuffling them.
    incoming_df = (
        rebalance_for_write(applied_df, table.partition_by)
        if can_broadcast
        else applied_df
    )
    output_df = union_by_name(incoming_df, retained_df).select(*source_df.columns)
    version = table.stage(
        output_df, only=[], retire=changed_files, grouped=can_broadcast
    )
    if merge_policy:
        written_df = table.read_written(version).select(
            *keys, compared_struct.alias("new")
        )
        changes_df = changes_df.drop("new").join(written_df, keys)
    return UpsertResult(
        version,
        upserts_df,
        changes_df,
        applied_df.select(*source_df.columns),
        changed_count,
    )
