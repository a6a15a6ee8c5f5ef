"""Binary text classifier that detects one- and two-star reviews."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    exp,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from feedback_lake.errors import TrainingInputError
from feedback_lake.functions.labels import (
    SPLITS,
    VALIDATION_YEAR,
    is_low_rating,
    split_by_year,
)
from feedback_lake.models import features, linear
from feedback_lake.models.text_model import TextModel
from feedback_lake.operators.frames import as_dict, from_dicts, alias_columns
from feedback_lake.operators.running_totals import running_totals
from feedback_lake.operators.scratch import materialize
from feedback_lake.operators.terms import term_totals
from feedback_lake.plans import metrics
from feedback_lake.plans.quality import training_input_checks
from feedback_lake.schemas import PREDICTIONS
from feedback_lake.session import run_concurrently
from feedback_lake.sources.predictions import PROBABILITY_DIGITS

TARGET = "low_rating: 1 for one or two stars, else 0"
DEVELOPMENT_SPLITS = ("train", "validation")

_SEARCH_COLUMNS = (
    "max_features int, min_df int, vocabulary_size bigint, threshold double,"
    " validation_f1 double, validation_roc_auc double, selected boolean"
)


@dataclass(frozen=True)
class SplitSize:
    """Total and low-rating review counts for a split."""

    rows: int
    low_rows: int


def filter_split(dataset: DataFrame, split_name: str) -> DataFrame:
    """Return the rows of the given split."""
    return dataset.filter(col("split_name") == split_name)


def require_usable_splits(
    dataset: DataFrame, splits: Sequence[str] = SPLITS
) -> dict[str, SplitSize]:
    """Return the size of each split, raising on empty text, invalid labels or a missing class."""
    checks = training_input_checks(dataset, splits).drop("reviewer_count").collect()
    errors = [
        f"{check.split_name} has {check.row_count} rows, of which {check.low_rating_rows} are low,"
        f" {check.empty_text_rows} lack text and {check.invalid_label_rows} have an invalid label"
        for check in checks
        if not check.usable
    ]
    if errors:
        requirement = (
            "every split needs both classes, text in each row and labels of 0 or 1"
        )
        raise TrainingInputError(f"{requirement}: {'; '.join(sorted(errors))}")
    return {
        check.split_name: SplitSize(check.row_count, check.low_rating_rows)
        for check in checks
    }


def fit(train_df: DataFrame, size: SplitSize, vocabulary: pa.Table) -> TextModel:
    """Fit a class-balanced, L2-regularized logistic regression (C = 1)."""
    class_rows = [size.rows - size.low_rows, size.low_rows]
    fits = linear.fit_one_vs_rest(
        train_df, vocabulary, col("low_rating"), class_rows, [1], linear.LOG_LOSS
    )
    weights = fits[0].point
    terms = vocabulary.append_column("coefficient", pa.array(weights[:-1]))
    settings = {"target": TARGET, "threshold": metrics.NEUTRAL_THRESHOLD / 100}
    return TextModel(
        terms,
        {"coefficient": float(weights[-1])},
        settings | linear.summarize_convergence(fits),
    )


def with_probabilities(reviews: DataFrame, model: TextModel) -> DataFrame:
    """Add the unrounded `probability_low_rating` and rename any label to `actual_low_rating`."""
    probability = 1 / (1 + exp(-col("margins.coefficient")))
    scored = model.with_margins(reviews).withColumnRenamed(
        "low_rating", "actual_low_rating"
    )
    return scored.select(
        "*", "margins.known_terms", probability.alias("probability_low_rating")
    )


def with_predicted_labels(scored: DataFrame, model: TextModel) -> DataFrame:
    """Add `predicted_low_rating`, applying the model threshold before rounding the probability."""
    probability = col("probability_low_rating")
    prediction_cols = {
        "predicted_low_rating": (probability >= model.settings["threshold"]).cast(
            "int"
        ),
        "probability_low_rating": F.round(probability, PROBABILITY_DIGITS),
    }
    return scored.withColumns(prediction_cols).drop("margins")


def score(reviews: DataFrame, model: TextModel) -> DataFrame:
    """Add `known_terms`, `probability_low_rating` and `predicted_low_rating` to reviews."""
    return with_predicted_labels(with_probabilities(reviews, model), model)


def explain_flagged_reviews(
    reviews: DataFrame, model: TextModel, limit: int = 5
) -> DataFrame:
    """Return the top `limit` terms contributing to each low-rating prediction.

    `positive_total` and `negative_total` cover all of a review's terms, not just those returned.
    """

    def sum_contributions(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term.contribution)

    def with_sort_key(term: Column) -> Column:
        contribution = F.round(term.contribution, PROBABILITY_DIGITS)
        return struct((-contribution).alias("order"), term.alias("reason"))

    flagged = score(reviews, model).filter("predicted_low_rating = 1")
    positive_terms = F.filter("contributions", lambda term: term.contribution > 0)
    negative_terms = F.filter("contributions", lambda term: term.contribution < 0)
    explained = model.with_contributions(flagged).select(
        "review_id",
        "parent_asin",
        "probability_low_rating",
        *alias_columns(
            positive_total=sum_contributions(positive_terms),
            negative_total=sum_contributions(negative_terms),
            reasons=F.slice(
                sort_array(transform(positive_terms, with_sort_key)), 1, limit
            ).reason,
        ),
    )
    return explained.select("*", posexplode("reasons")).selectExpr(
        "review_id",
        "pos + 1 AS reason_rank",
        "parent_asin",
        "probability_low_rating",
        "col.*",
        "positive_total",
        "negative_total",
    )


def tune_threshold(model: TextModel, validation_scores: DataFrame) -> TextModel:
    """Return a copy of the model with the threshold that maximizes validation F1."""
    best = metrics.threshold_sweep(validation_scores).filter("selected")
    rounded_f1 = metrics.metric_columns("f1", digits=metrics.METRIC_DIGITS)
    threshold_pct, f1 = best.select("threshold_pct", *rounded_f1).first()
    tuned_settings = {"threshold": threshold_pct / 100, "validation_f1": f1}
    return replace(model, settings=model.settings | tuned_settings)


def train(
    dataset: DataFrame,
    train_size: SplitSize,
    max_features: int = features.MAX_FEATURES,
    min_df: int = features.MIN_DF,
) -> TextModel:
    """Fit on the train split and tune on the validation split. Test rows are never read."""
    train_df = filter_split(dataset, "train")
    vocabulary = features.fit_vocabulary(train_df, max_features, min_df)
    model = fit(train_df, train_size, features.collect_vocabulary(vocabulary))
    return tune_threshold(
        model, with_probabilities(filter_split(dataset, "validation"), model)
    )


def as_predictions(test_scores: DataFrame, model: TextModel) -> DataFrame:
    """Label scored test reviews and cast them to the prediction table schema."""
    predictions = with_predicted_labels(test_scores, model)
    return predictions.select(
        *[col(field.name).cast(field.dataType) for field in PREDICTIONS]
    )


def term_weights(terms: DataFrame) -> DataFrame:
    """Rank a model's terms by descending coefficient, strongest low-rating indicator first."""
    ranked = running_totals(terms, [desc("coefficient"), "term"], {"risk_rank": lit(1)})
    return ranked.select("term", "document_count", "idf", "coefficient", "risk_rank")


def temporal_holdout(
    facts: DataFrame, validation_year: int = VALIDATION_YEAR
) -> DataFrame:
    """Train on earlier years, tune on `validation_year`, and report metrics per later month."""
    split_name = split_by_year(col("review_year"), validation_year).alias("split_name")
    label = is_low_rating().cast("int").alias("low_rating")
    columns = ["review_id", "user_id", "review_text", label, "review_month", split_name]
    dataset = materialize(facts.select(*columns), partition_by=["split_name"])
    train_size = require_usable_splits(dataset, DEVELOPMENT_SPLITS)["train"]
    model = train(dataset, train_size)
    threshold = model.settings["threshold"]
    test_scores = with_probabilities(filter_split(dataset, "test"), model)
    return metrics.binary_metrics(test_scores, threshold, ["review_month"]).select(
        "review_month",
        *alias_columns(
            train_rows=lit(train_size.rows).cast("bigint"),
            vocabulary_size=lit(len(model.terms)).cast("bigint"),
            threshold=lit(threshold),
            test_rows=col("row_count"),
            actual_low_rows=col("actual_positive_rows"),
        ),
        "true_positive",
        "false_positive",
        "f1",
        "roc_auc",
    )


def parameter_search(
    dataset: DataFrame,
    max_features: Sequence[int] = (5000, 50_000),
    min_df: Sequence[int] = (2, 10),
) -> DataFrame:
    """Grid search the vocabulary parameters and select the best combination by validation F1.

    Term counts are computed once, and combinations that produce the same vocabulary share one fit.
    Ties are broken by lower `max_features`, then by higher `min_df`.
    """
    spark = dataset.sparkSession
    columns = ["review_id", "user_id", "review_text", "low_rating", "split_name"]
    dataset = dataset.filter("split_name <> 'test'").select(*columns)
    dataset = materialize(dataset, partition_by=["split_name"])
    train_size = require_usable_splits(dataset, DEVELOPMENT_SPLITS)["train"]
    train_df = filter_split(dataset, "train")
    validation_df = filter_split(dataset, "validation")
    term_counts = materialize(term_totals(train_df))

    def build_vocabulary(params: tuple[int, int]) -> pa.Table:
        return features.collect_vocabulary(
            features.select_vocabulary(term_counts, *params)
        )

    def fit_and_evaluate(vocabulary: pa.Table) -> dict:
        model = fit(train_df, train_size, vocabulary)
        scores = with_probabilities(validation_df, model)
        scores = materialize(
            scores.select("actual_low_rating", "probability_low_rating")
        )
        tuned_settings = tune_threshold(model, scores).settings
        roc_auc = as_dict(metrics.binary_metrics(scores, tuned_settings["threshold"]))[
            "roc_auc"
        ]
        return {
            **tuned_settings,
            "vocabulary_size": len(vocabulary),
            "validation_roc_auc": roc_auc,
        }

    param_grid = list(product(max_features, min_df))
    vocabularies = run_concurrently(
        spark, *[partial(build_vocabulary, params) for params in param_grid]
    )
    unique_vocabs = [
        terms for i, terms in enumerate(vocabularies) if terms not in vocabularies[:i]
    ]
    results = run_concurrently(
        spark, *[partial(fit_and_evaluate, terms) for terms in unique_vocabs]
    )
    trials = [
        {
            "max_features": max_terms,
            "min_df": min_docs,
            **results[unique_vocabs.index(terms)],
        }
        for (max_terms, min_docs), terms in zip(param_grid, vocabularies)
    ]
    best = max(
        trials,
        key=lambda row: (row["validation_f1"], -row["max_features"], row["min_df"]),
    )
    return from_dicts(
        spark, [{**row, "selected": row is best} for row in trials], _SEARCH_COLUMNS
    )
