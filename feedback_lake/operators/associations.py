"""Clustering of items that co-occur more often than expected by chance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, ln

from feedback_lake.operators.components import connected_components
from feedback_lake.operators.dedup import first_per_key
from feedback_lake.operators.joins import lookup_join
from feedback_lake.operators.scratch import materialize


def cluster_by_cooccurrence(
    cooccurrences: DataFrame, min_lift: float, min_llr: float
) -> DataFrame:
    """Return (item, group) cluster assignments, given one (one, other) row per co-occurrence.

    Each iteration merges every cluster with its most strongly associated cluster, provided their
    lift reaches `min_lift` and their log-likelihood ratio (LLR) statistic reaches `min_llr`. Counts
    are then re-aggregated by cluster, so a single shared item does not chain two clusters together.
    Each cluster is identified by its minimum item.
    """
    symmetric_pairs = cooccurrences.selectExpr(
        "stack(2, one, other, other, one) AS (one, other)"
    )
    pairs = materialize(
        symmetric_pairs.groupBy("one", "other").agg(count("*").alias("seen"))
    )
    (total_count,) = pairs.agg(F.sum("seen")).first()
    assignments = pairs.selectExpr("one AS item", "one AS group").distinct()
    while True:
        edges = _find_strongest_edges(pairs, total_count or 1, min_lift, min_llr)
        components = connected_components(edges, "one", "other")
        if components.isEmpty():
            return materialize(assignments)
        assignments = _relabel_with_roots(
            assignments, "group", components, spread_by="item"
        )
        pairs = _relabel_with_roots(
            _relabel_with_roots(pairs, "one", components, "other"),
            "other",
            components,
            "one",
        )
        pairs = materialize(
            pairs.groupBy("one", "other").agg(F.sum("seen").alias("seen"))
        )


def _find_strongest_edges(
    pairs: DataFrame, total_count: int, min_lift: float, min_llr: float
) -> DataFrame:
    totals = pairs.groupBy("one").agg(F.sum("seen"))
    edges = pairs.filter("one <> other")
    for side, opposite in (("one", "other"), ("other", "one")):
        side_totals = totals.toDF(side, f"{side}_seen")
        edges = lookup_join(edges, side_totals, [side], spread_by=opposite, stored=True)
    observed = col("seen")
    expected = col("one_seen") / total_count * col("other_seen")
    llr = F.round(2 * (observed * ln(observed / expected) - observed + expected), 6)
    significant_edges = edges.filter(
        (observed >= min_lift * expected) & (llr >= min_llr)
    )
    return first_per_key(significant_edges, ["one"], llr.desc(), "other")


def _relabel_with_roots(
    df: DataFrame, column: str, components: DataFrame, spread_by: str
) -> DataFrame:
    roots = components.withColumnRenamed("node", column)
    joined = lookup_join(df, roots, [column], "left", spread_by)
    return joined.withColumn(column, coalesce("root", column)).drop("root")
