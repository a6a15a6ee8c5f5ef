"""Descriptive reports over the Silver layer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    isnotnull,
    lit,
)

from feedback_lake.functions.labels import is_low_rating
from feedback_lake.functions.numbers import percent, rounded_ratio, sum_if
from feedback_lake.operators.frames import alias_columns, union_by_name
from feedback_lake.operators.joins import lookup_join
from feedback_lake.operators.scratch import materialize
from feedback_lake.plans.gold import rating_metrics, aggregate_rating_totals


def rating_distribution(facts: DataFrame) -> DataFrame:
    """Report class balance: count, share, mean text length and verified share per star rating."""
    rating_totals = facts.groupBy("rating").agg(
        *alias_columns(
            review_count=count("*"),
            length_sum=F.sum("text_length"),
            verified=count_if("verified_purchase"),
        )
    )
    global_window = Window.partitionBy()
    return rating_totals.select(
        "rating",
        "review_count",
        *alias_columns(
            pct_reviews=percent(
                "review_count", F.sum("review_count").over(global_window), 2
            ),
            avg_text_length=rounded_ratio("length_sum", "review_count", 1),
            pct_verified=percent("verified", "review_count", 2),
        ),
    ).orderBy("rating")


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Return the average rating, low-rating share and verified-purchase share per month."""
    return (
        aggregate_rating_totals(facts, "review_month")
        .withColumns(rating_metrics(2))
        .select(
            "review_month",
            "review_count",
            "average_rating",
            "low_rating_count",
            "low_rating_pct",
            "verified_purchase_pct",
        )
        .orderBy("review_month")
    )


def product_summary(
    facts: DataFrame, products: DataFrame, min_reviews: int = 5
) -> DataFrame:
    """Rank products with at least `min_reviews` by their share of one- and two-star reviews."""
    return (
        aggregate_rating_totals(facts, "parent_asin")
        .filter(col("review_count") >= min_reviews)
        .join(products.drop("average_rating"), "parent_asin")
        .withColumns(rating_metrics(2))
        .selectExpr(
            "parent_asin",
            "product_title",
            "main_category",
            "price",
            "review_count",
            "average_rating AS sampled_average_rating",
            "low_rating_pct",
            "average_helpful_votes",
        )
        .orderBy(desc("low_rating_pct"), desc("review_count"), "parent_asin")
    )


def dataset_profile(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute summary statistics in one pass, using grouping sets on product and reviewer."""
    known_products = products.select("parent_asin", lit(True).alias("known"))
    keys = ("parent_asin", "user_id")
    groups = union_by_name(facts, known_products).groupingSets(
        [[key] for key in keys], *keys
    )
    groups = groups.agg(
        *alias_columns(
            reviews=count("rating"),
            low=count_if(is_low_rating()),
            verified=count_if("verified_purchase"),
            known=bool_or("known"),
            first_year=F.min("review_year"),
            last_year=F.max("review_year"),
        )
    )
    is_product = isnotnull("parent_asin")
    review_count = sum_if(is_product, "reviews")
    low_rating_count = sum_if(is_product, "low")
    return groups.agg(
        *alias_columns(
            review_count=review_count,
            matched_product_count=count_if(expr("known AND reviews > 0")),
            reviewer_count=count("user_id"),
            low_rating_count=low_rating_count,
            low_rating_pct=percent(low_rating_count, review_count, 2),
            verified_purchase_pct=percent(
                sum_if(is_product, "verified"), review_count, 2
            ),
            first_year=F.min("first_year"),
            last_year=F.max("last_year"),
        )
    )


def category_store_rollup(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up low-rating metrics by store within category, by category, and overall.

    Additive measures are rolled up from one row per product. Distinct reviewer counts are not
    additive, so they are computed from one row per store and reviewer.
    """
    levels = ("main_category", "store")
    grain = lit(["store", "category", None, "total"])[grouping_id()].alias("grain")
    reviews = materialize(facts.select("parent_asin", "user_id", "rating"))
    product_dim = materialize(products.select("parent_asin", *levels))
    aggs = alias_columns(
        reviews=count("*"), low=count_if(is_low_rating()), stars=F.sum("rating")
    )
    by_product = (
        reviews.groupBy("parent_asin").agg(*aggs).join(product_dim, "parent_asin")
    )
    metrics = by_product.rollup(*levels).agg(
        grain,
        *alias_columns(
            review_count=F.sum("reviews"),
            product_count=count("*"),
            low_rating_count=F.sum("low"),
            average_rating=F.sum("stars") / F.sum("reviews"),
        ),
    )
    enriched = lookup_join(
        reviews, product_dim, ["parent_asin"], spread_by="user_id", stored=True
    )
    reviewers = enriched.select(*levels, "user_id").distinct().rollup(*levels)
    reviewers = reviewers.agg(grain, count_distinct("user_id").alias("reviewer_count"))
    count_cols = ("review_count", "product_count", "reviewer_count", "low_rating_count")
    combined = union_by_name(metrics, reviewers).groupBy("grain", *levels)
    return combined.agg(
        *[F.max(name).alias(name) for name in (*count_cols, "average_rating")]
    )
