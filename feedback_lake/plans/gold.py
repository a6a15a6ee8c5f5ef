"""Gold layer tables: monthly aggregates and the labelled training table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from feedback_lake.functions.labels import (
    RATINGS,
    is_low_rating,
    split_by_bucket,
    user_split_bucket,
)
from feedback_lake.functions.numbers import (
    percent,
    rounded_ratio,
    sum_if,
    widen_integer,
)
from feedback_lake.operators.frames import alias_columns

STAR_COUNTS = (
    "one_star_count",
    "two_star_count",
    "three_star_count",
    "four_star_count",
    "five_star_count",
)

RATING_MONTHLY_COLUMNS = (
    "review_month",
    "review_year",
    "review_count",
    "average_rating",
    "low_rating_count",
    "low_rating_pct",
    *STAR_COUNTS,
    "verified_purchase_count",
    "verified_purchase_pct",
    "helpful_vote_count",
)


def aggregate_rating_totals(
    facts: DataFrame, *keys: Column | str, weight: Column | None = None
) -> DataFrame:
    """Aggregate the per-group counts and sums from which all rating metrics are derived.

    Totals are additive across batches, and a row with `weight` -1 retracts a row counted earlier.
    Spark prunes any aggregates that the caller does not use.
    """
    weight = lit(1) if weight is None else weight
    rating = col("rating")
    return facts.groupBy(*keys).agg(
        *alias_columns(
            review_count=F.sum(weight),
            rating_sum=F.sum(rating * weight),
            low_rating_count=sum_if(is_low_rating(), weight),
            verified_purchase_count=sum_if(col("verified_purchase"), weight),
            vote_sum=F.sum(widen_integer("helpful_vote") * weight),
        ),
        *[
            sum_if(rating == r, weight).alias(name)
            for r, name in zip(RATINGS, STAR_COUNTS)
        ],
    )


def rating_metrics(digits: int) -> dict[str, Column]:
    """Return means and percentages over `aggregate_rating_totals` output, each rounded once."""
    return {
        "average_rating": rounded_ratio("rating_sum", "review_count", digits),
        "low_rating_pct": percent("low_rating_count", "review_count", digits),
        "verified_purchase_pct": percent(
            "verified_purchase_count", "review_count", digits
        ),
        "average_helpful_votes": rounded_ratio(
            "vote_sum", "review_count", digits, precision=26
        ),
        "helpful_vote_count": col("vote_sum").try_cast("bigint"),
    }


def rating_monthly(facts: DataFrame) -> DataFrame:
    """Compute monthly rating metrics for the trend dashboard."""
    monthly_totals = aggregate_rating_totals(facts, "review_month", "review_year")
    return monthly_totals.withColumns(rating_metrics(4)).select(*RATING_MONTHLY_COLUMNS)


def product_monthly(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly rating metrics per known product, with the product's attributes.

    Facts are aggregated to one row per product and month before the join, which limits skew.
    """
    monthly_totals = aggregate_rating_totals(
        facts, "parent_asin", "review_month", "review_year"
    )
    return (
        monthly_totals.join(products.drop("average_rating"), "parent_asin")
        .withColumns(rating_metrics(4))
        .select(
            "review_month",
            "review_year",
            "parent_asin",
            "product_title",
            "main_category",
            "store",
            "price",
            "price_status",
            "review_count",
            "average_rating",
            "low_rating_count",
            "low_rating_pct",
            "verified_purchase_count",
            "average_helpful_votes",
            "helpful_vote_count",
        )
    )


def training_extract(facts: DataFrame) -> DataFrame:
    """Select each review's text and label, with its reviewer's split bucket."""
    return facts.select(
        "review_id",
        "user_id",
        "parent_asin",
        "review_text",
        "rating",
        is_low_rating().cast("int").alias("low_rating"),
        user_split_bucket(col("user_id")).alias("user_split_bucket"),
        "review_year",
    )


def model_training(facts: DataFrame) -> DataFrame:
    """Split the training extract 80/10/10 by reviewer to prevent leakage across splits."""
    split_name = split_by_bucket(col("user_split_bucket"))
    return training_extract(facts).withColumn("split_name", split_name)


def monthly_rating_summary(facts: DataFrame) -> DataFrame:
    """Aggregate reviews by month and star rating, in long format."""
    return facts.groupBy("review_month", "rating").agg(
        *alias_columns(
            review_count=count("*"),
            verified_review_count=count_if("verified_purchase"),
            average_helpful_votes=avg("helpful_vote"),
            average_text_length=avg("text_length"),
        )
    )


def rating_counts(facts: DataFrame) -> DataFrame:
    """Count reviews per star rating."""
    return (
        facts.groupBy("rating").agg(count("*").alias("review_count")).orderBy("rating")
    )


def model_features(facts: DataFrame) -> DataFrame:
    """Select the input columns for the five-class baseline model."""
    return facts.select("review_id", "review_text", "rating", "review_year")
