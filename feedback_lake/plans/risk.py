"""Product-level views of predicted low ratings, for dashboards and manual follow-up."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    row_number,
    struct,
    unix_micros,
)

from feedback_lake.functions.labels import is_low_rating
from feedback_lake.functions.numbers import percent, rounded_mean
from feedback_lake.functions.times import DAY_MICROS
from feedback_lake.operators.dedup import top_per_key
from feedback_lake.operators.frames import alias_columns
from feedback_lake.operators.joins import lookup_join
from feedback_lake.operators.scratch import materialize

MIN_TEST_REVIEWS = 3


def risk_sort_order() -> list[Column | str]:
    """Return the dashboard sort order, highest risk first."""
    return [
        desc("average_low_rating_probability"),
        desc("test_review_count"),
        "parent_asin",
    ]


def _product_risk(
    predictions: DataFrame, products: DataFrame, min_reviews: int
) -> DataFrame:
    labels = ("actual_low_rating", "predicted_low_rating")
    per_product = predictions.groupBy("parent_asin").agg(
        count("*").alias("test_review_count"),
        *[F.sum(label).alias(f"{label}_count") for label in labels],
        *[
            percent(F.sum(label), count(label), 2).alias(f"{label}_pct")
            for label in labels
        ],
        rounded_mean("probability_low_rating", 4).alias(
            "average_low_rating_probability"
        ),
    )
    attributes = products.select(
        "parent_asin",
        "product_title",
        "main_category",
        "store",
        "price",
        "price_status",
    )
    eligible = per_product.filter(col("test_review_count") >= min_reviews)
    return attributes.join(eligible, "parent_asin")


def risk_dashboard(
    predictions: DataFrame, products: DataFrame, min_reviews: int = MIN_TEST_REVIEWS
) -> DataFrame:
    """Compare actual and predicted low ratings for each product with enough held-out reviews."""
    return _product_risk(predictions, products, min_reviews).orderBy(*risk_sort_order())


def riskiest_products(
    predictions: DataFrame,
    products: DataFrame,
    limit: int = 25,
    min_reviews: int = MIN_TEST_REVIEWS,
) -> DataFrame:
    """Return the top `limit` products, ranked by mean low-rating probability."""
    top_products = risk_dashboard(predictions, products, min_reviews).limit(limit)
    return top_products.select(
        "parent_asin",
        "product_title",
        "main_category",
        "test_review_count",
        "predicted_low_rating_count",
        "predicted_low_rating_pct",
        "average_low_rating_probability",
        row_number().over(Window.orderBy(*risk_sort_order())).alias("risk_rank"),
    )


def with_product_details(
    reviews: DataFrame, products: DataFrame, stored: bool = False
) -> DataFrame:
    """Add `product_title` and `store`, which are null for reviews with no matching product."""
    details = products.select("parent_asin", "product_title", "store")
    return lookup_join(reviews, details, ["parent_asin"], "left", stored=stored)


def follow_up_queue(
    scored: DataFrame, products: DataFrame, length: int = 10
) -> DataFrame:
    """Return the top `length` flagged reviews per store and month, by low-rating probability."""
    flagged = scored.filter("predicted_low_rating = 1").select(
        "review_id",
        "parent_asin",
        "review_month",
        "helpful_vote",
        "probability_low_rating",
        "review_text",
    )
    order = [desc("probability_low_rating"), desc("helpful_vote"), "review_id"]
    enriched = with_product_details(flagged, products)
    queues = top_per_key(
        enriched, ["store", "review_month"], order, length, "queue_position"
    )
    return queues.select(
        "review_id",
        "store",
        "review_month",
        "queue_position",
        "parent_asin",
        "product_title",
        "probability_low_rating",
        "review_text",
    )


def product_scorecard(
    scored: DataFrame, products: DataFrame, min_reviews: int = 5, recent_days: int = 90
) -> DataFrame:
    """Report volume, risk, recent vs. earlier low-rating rate and riskiest review per product.

    'Recent' is relative to each product's latest review, which requires a second pass. That pass
    scans four narrow columns; only the first pass reads the review text.
    """
    reviews = materialize(
        scored.select(
            "review_id",
            "parent_asin",
            "review_ts",
            "rating",
            "verified_purchase",
            "probability_low_rating",
            "review_text",
        )
    )
    risk_sort_key = struct(-col("probability_low_rating"), "review_id", "review_text")
    overall_stats = reviews.groupBy("parent_asin").agg(
        *alias_columns(
            review_count=count("*"),
            low_count=count_if(is_low_rating()),
            verified_share=count_if("verified_purchase") / count("*"),
            average_probability=avg("probability_low_rating"),
            riskiest=F.min(risk_sort_key),
        )
    )
    latest_timestamps = reviews.groupBy("parent_asin").agg(
        F.max("review_ts").alias("latest_ts")
    )
    age_micros = unix_micros("latest_ts") - unix_micros("review_ts")
    recent_stats = (
        lookup_join(reviews, latest_timestamps, ["parent_asin"], stored=True)
        .filter(age_micros < recent_days * DAY_MICROS)
        .groupBy("parent_asin")
        .agg(
            *alias_columns(
                recent_review_count=count("*"), recent_low=count_if(is_low_rating())
            )
        )
    )
    return (
        overall_stats.filter(col("review_count") >= min_reviews)
        .join(recent_stats, "parent_asin")
        .join(products, "parent_asin")
        .selectExpr(
            "parent_asin",
            "product_title",
            "review_count",
            "verified_share",
            "average_probability",
            "recent_review_count",
            "recent_low / recent_review_count AS recent_low_share",
            "try_divide(low_count - recent_low, review_count - recent_review_count)"
            " AS earlier_low_share",
            "riskiest.review_id AS riskiest_review_id",
            "riskiest.review_text AS riskiest_review_text",
        )
    )
