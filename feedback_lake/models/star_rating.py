"""Five-class baseline that predicts a review's star rating from its text."""

from collections.abc import Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, col, lit, struct

from feedback_lake.functions.labels import RATINGS
from feedback_lake.models import features, linear
from feedback_lake.models.text_model import TextModel
from feedback_lake.operators.stratified import stratified_split

# Split and vocabulary settings of the baseline.
TEST_SHARE = Fraction(1, 5)
SEED = 42
MAX_FEATURES = 30_000

TARGET = "rating: one to five stars"


def split_by_rating(reviews: DataFrame, seed: int = SEED) -> DataFrame:
    """Split materialized reviews 80/20 with an exact test quota per rating, `rating_test_rows`."""
    split_df = stratified_split(reviews, "review_id", "rating", TEST_SHARE, seed)
    return split_df.withColumnRenamed("test_quota", "rating_test_rows")


def _coefficient_column(rating: int) -> str:
    return f"coefficient_{rating}"


def fit(train_df: DataFrame, rating_counts: Mapping[int, int]) -> TextModel:
    """Fit a class-weighted one-vs-rest linear SVM (C = 1) for each rating present in the data."""
    ratings = sorted(rating for rating, count in rating_counts.items() if count)
    settings = {"target": TARGET, "ratings": ratings}
    terms = features.collect_vocabulary(features.fit_vocabulary(train_df, MAX_FEATURES))
    if len(ratings) < 2:
        return TextModel(terms, {}, settings | linear.summarize_convergence([]))

    fits = linear.fit_one_vs_rest(
        train_df,
        terms,
        label=col("rating") - 1,
        class_rows=[rating_counts.get(rating, 0) for rating in RATINGS],
        targets=[rating - 1 for rating in ratings],
        loss=linear.SQUARED_HINGE,
    )
    intercepts = {}
    for rating, solution in zip(ratings, fits):
        terms = terms.append_column(
            _coefficient_column(rating), pa.array(solution.point[:-1])
        )
        intercepts[_coefficient_column(rating)] = float(solution.point[-1])
    return TextModel(terms, intercepts, settings | linear.summarize_convergence(fits))


def predict(reviews: DataFrame, model: TextModel) -> DataFrame:
    """Add `predicted_rating`, the rating with the highest margin. Ties go to the lower rating."""
    ratings = model.settings["ratings"]
    if len(ratings) < 2:
        return reviews.withColumn(
            "predicted_rating", lit(max(ratings, default=RATINGS[-1]))
        )
    candidates = [
        struct(
            (-col("margins")[_coefficient_column(r)]).alias("cost"),
            lit(r).alias("rating"),
        )
        for r in ratings
    ]
    best_rating = array_min(array(*candidates))["rating"]
    return (
        model.with_margins(reviews)
        .withColumn("predicted_rating", best_rating)
        .drop("margins")
    )
