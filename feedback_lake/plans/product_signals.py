"""Product-level low-rating signals, based on star ratings alone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, expr, lit, sqrt

from feedback_lake.functions.numbers import total, widen_integer
from feedback_lake.functions.text import strip
from feedback_lake.functions.times import month_number
from feedback_lake.operators.components import connected_components
from feedback_lake.operators.frames import alias_columns
from feedback_lake.operators.joins import lookup_join, repeated_lookups
from feedback_lake.operators.running_totals import running_totals
from feedback_lake.operators.scratch import materialize
from feedback_lake.plans.gold import aggregate_rating_totals
from feedback_lake.plans.products import deduplicate_products

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96

_SWEEPS_PER_CHECKPOINT = 5


def _low_rating_counts(facts: DataFrame, *keys: str) -> DataFrame:
    return aggregate_rating_totals(facts, *keys).select(
        *keys, "review_count", "low_rating_count"
    )


def emerging_issues(
    facts: DataFrame,
    baseline_months: int = 6,
    min_reviews: int = 5,
    min_rise_pct: int = 20,
) -> DataFrame:
    """Find product-months whose low-rating rate spikes above the trailing calendar months' rate."""
    baseline_window = (
        Window.partitionBy("parent_asin")
        .orderBy(month_number("review_month"))
        .rangeBetween(-baseline_months, -1)
    )
    monthly_counts = _low_rating_counts(
        facts, "parent_asin", "review_month"
    ).withColumns(
        {
            "baseline_review_count": F.sum("review_count").over(baseline_window),
            "baseline_low_count": F.sum("low_rating_count").over(baseline_window),
        }
    )
    review_count = widen_integer("review_count")
    baseline_count = widen_integer("baseline_review_count")
    # Cross-multiply so floating-point error cannot exclude an increase exactly at the threshold.
    increase = (
        widen_integer("low_rating_count") * baseline_count
        - widen_integer("baseline_low_count") * review_count
    )
    return (
        monthly_counts.filter(
            (review_count >= min_reviews) & (baseline_count >= min_reviews)
        )
        .filter(increase * 100 >= review_count * baseline_count * min_rise_pct)
        .withColumn(
            "share_rise",
            expr(
                "low_rating_count / review_count - baseline_low_count / baseline_review_count"
            ),
        )
    )


def low_rating_concentration(facts: DataFrame) -> DataFrame:
    """Rank products by descending low-rating count, with the cumulative share of low ratings."""
    products = _low_rating_counts(facts, "parent_asin").filter("low_rating_count > 0")
    order = [desc("low_rating_count"), "review_count", "parent_asin"]
    sum_cols = {"product_rank": lit(1), "cumulative_low_count": "low_rating_count"}
    return running_totals(products, order, sum_cols).selectExpr(
        *products.columns,
        *sum_cols,
        "cumulative_low_count / cumulative_low_count_total AS cumulative_low_share",
    )


def risk_confidence(
    facts: DataFrame, products: DataFrame, z: float = Z_95
) -> DataFrame:
    """Compute Wilson intervals for product low-rating rates; rank by lower bound per category."""
    n = col("review_count").cast("double")
    k = col("low_rating_count").cast("double")
    centre = k + z * z / 2
    margin = z * sqrt(k * (n - k) / n + z * z / 4)
    intervals = (
        products.select("parent_asin", "main_category")
        .join(_low_rating_counts(facts, "parent_asin"), "parent_asin")
        .withColumns(
            {
                "rate_lower": F.round((centre - margin) / (n + z * z), 6),
                "rate_upper": F.round((centre + margin) / (n + z * z), 6),
            }
        )
    )
    order = [desc("rate_lower"), desc("review_count"), "parent_asin"]
    ranked = running_totals(
        intervals, order, {"category_rank": lit(1)}, ["main_category"]
    )
    return ranked.select(*intervals.columns, "category_rank")


def reviewer_adjusted_ratings(
    facts: DataFrame, iterations: int = 10, damping: int = 5
) -> DataFrame:
    """Adjust product ratings for reviewer bias, shrinking to the global mean when data is sparse.

    Each iteration re-estimates product biases from reviewer biases, then the reverse.
    Facts are aggregated once to one row per product and reviewer, then partitioned once by
    product and once by reviewer. After that, only the biases are shuffled.
    """
    pairs = materialize(
        aggregate_rating_totals(facts, "parent_asin", "user_id").select(
            "parent_asin", "user_id", "review_count", "rating_sum"
        )
    )
    review_count = F.sum("review_count")
    avg_rating = F.sum("rating_sum") / F.sum("review_count")
    global_mean = pairs.agg(avg_rating).first()[0] or 0.0
    residual = col("rating_sum") - col("review_count") * (global_mean + col("effect"))
    bias = (F.sum(residual) / (review_count + damping)).alias("effect")

    with (
        repeated_lookups(pairs, "parent_asin", spread_by="user_id") as join_on_product,
        repeated_lookups(pairs, "user_id", spread_by="parent_asin") as join_on_reviewer,
    ):
        by_product = pairs.withColumn("effect", lit(0.0)).groupBy("parent_asin")
        for iteration in range(1, iterations):
            reviewer_biases = (
                join_on_product(by_product.agg(bias)).groupBy("user_id").agg(bias)
            )
            if iteration % _SWEEPS_PER_CHECKPOINT == 0:
                reviewer_biases = materialize(reviewer_biases)
            by_product = join_on_reviewer(reviewer_biases).groupBy("parent_asin")
        rating_aggs = alias_columns(
            review_count=review_count,
            average_rating=avg_rating,
            adjusted_rating=global_mean + bias,
        )
        return materialize(by_product.agg(*rating_aggs))


def bought_together_families(raw_products: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each product's family (bought-together connected component) and its total counts."""
    products = deduplicate_products(raw_products).selectExpr(
        "product_key AS parent_asin", "bought_together"
    )
    keys = products.select("parent_asin")
    candidate_edges = products.select(
        col("parent_asin").alias("lister"), explode("bought_together").alias("listed")
    ).select("lister", strip("listed").alias("parent_asin"))
    edges = lookup_join(candidate_edges, keys, ["parent_asin"], spread_by="lister")
    components = connected_components(edges, "lister", "parent_asin").toDF(
        "parent_asin", "root"
    )

    members = materialize(
        keys.join(components, "parent_asin", "left")
        .join(_low_rating_counts(facts, "parent_asin"), "parent_asin", "left")
        .withColumn("family_id", coalesce("root", "parent_asin"))
    )
    families = members.groupBy("family_id").agg(
        *alias_columns(
            family_size=count("*"),
            family_review_count=total("review_count"),
            family_low_count=total("low_rating_count"),
        )
    )
    enriched = lookup_join(
        members, families, ["family_id"], spread_by="parent_asin", stored=True
    )
    return enriched.select("parent_asin", *families.columns)
