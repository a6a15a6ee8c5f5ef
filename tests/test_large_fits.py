"""Training on large datasets converges in few passes, even with highly correlated terms."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence

from feedback_lake.models import conditioning, features, linear, low_rating, star_rating
from feedback_lake.operators.frames import from_dicts
from feedback_lake.operators.scratch import materialize
from tests import brute_force

COPIES = 60


@pytest.fixture(scope="module")
def wordings():
    # Synthetic reviews: a brand plus template phrases that correlate only loosely with the rating.
    rng = random.Random(0)
    opinions = [
        "broke at once",
        "is not so good",
        "is just okay",
        "is quite good",
        "is the best",
    ]
    fillers = [
        "comes in a small box",
        "came on a monday",
        "was a gift",
        "is used at work",
    ]
    rows = []
    for _ in range(2000):
        stars = rng.randint(1, 5)
        brand = f"brand{int(40 ** rng.random())}"
        opinion = opinions[stars - 1] if rng.random() < 0.6 else rng.choice(opinions)
        text = " and it ".join(
            rng.sample([opinion, *rng.sample(fillers, 2)], rng.randint(2, 3))
        )
        rows.append({"review_text": f"my {brand} {text}", "rating": stars})
    return rows


@pytest.fixture(scope="module")
def many(spark, wordings):
    rows = [{**row, "number": index} for index, row in enumerate(wordings)]
    rows = from_dicts(spark, rows, "review_text string, rating int, number int")
    replicated_df = rows.withColumn(
        "copy", explode(sequence(lit(1), lit(COPIES)))
    ).selectExpr(
        "concat(number, '-', copy) AS review_id",
        "string(copy) AS user_id",
        "review_text",
        "rating",
        "int(rating <= 2) AS low_rating",
        "'train' AS split_name",
    )
    return materialize(replicated_df.coalesce(1))


def newton_optimum(wordings, terms, signs, weights, loss_derivatives):
    """Solve for the optimal coefficients by Newton's method, given loss derivatives by margin."""
    sparse = brute_force.Features(
        wordings, {row["term"]: row["idf"] for row in terms.to_pylist()}
    )
    matrix = np.zeros((len(wordings), sparse.width))
    coefs = np.zeros(sparse.width)
    matrix[sparse.rows, sparse.columns] = sparse.values * signs[sparse.rows]
    for _ in range(50):
        first_derivative, second_derivative = loss_derivatives(matrix @ coefs)
        gradient = coefs + matrix.T @ (weights * first_derivative)
        if np.linalg.norm(gradient) < 1e-6:
            return coefs
        hessian = (
            np.eye(sparse.width) + matrix.T * (weights * second_derivative) @ matrix
        )
        coefs -= np.linalg.solve(hessian, gradient)
    raise AssertionError("Newton's method did not converge")


def hinge_derivatives(margin):
    return -2 * np.maximum(1 - margin, 0), 2 * (margin < 1)


def log_derivatives(margin):
    error_probability = 1 / (1 + np.exp(margin))
    return -error_probability, error_probability * (1 - error_probability)


def test_large_star_rating_fit_converges_in_few_iterations(wordings, many):
    ratings = np.array([row["rating"] for row in wordings])
    model = star_rating.fit(many, Counter(ratings.tolist() * COPIES))
    assert max(model.settings["iterations"]) <= 40

    weights = COPIES * len(ratings) / (5 * np.bincount(ratings)[ratings])
    for stars, (name, intercept) in enumerate(model.intercepts.items(), 1):
        coefs = np.append(model.terms[name], intercept)
        signs = np.where(ratings == stars, 1, -1)
        optimum = newton_optimum(
            wordings, model.terms, signs, weights, hinge_derivatives
        )
        assert np.linalg.norm(coefs - optimum) <= 0.02 * np.linalg.norm(optimum)


def test_large_parameter_search_takes_few_passes(many, monkeypatch):
    pass_counts = Counter()
    original_one_pass = linear._one_pass

    def run_and_count_pass(blocks, coef_vectors, *args):
        pass_counts[len(coef_vectors[1]) - 1] += 1
        return original_one_pass(blocks, coef_vectors, *args)

    monkeypatch.setattr(linear, "_one_pass", run_and_count_pass)
    validation_df = many.filter("user_id = '1'").withColumn(
        "split_name", lit("validation")
    )
    trials = low_rating.parameter_search(
        many.union(validation_df), (100, 5000), (2,)
    ).collect()
    assert {trial.vocabulary_size for trial in trials} == set(pass_counts) and len(
        pass_counts
    ) == 2
    assert max(pass_counts.values()) <= 40


def test_large_low_rating_fit_converges_quickly_and_is_deterministic(
    wordings, many, monkeypatch
):
    labels = brute_force.low_rating_labels(wordings)
    split_size = low_rating.SplitSize(COPIES * len(labels), COPIES * int(labels.sum()))
    vocabulary = features.collect_vocabulary(features.fit_vocabulary(many))
    model = low_rating.fit(many, split_size, vocabulary)
    assert model.settings["iterations"][0] <= 40

    weights = COPIES * np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    optimum = newton_optimum(
        wordings, vocabulary, np.where(labels, 1, -1), weights, log_derivatives
    )

    # A lower limit treats the rarer brands like the long tail of a large vocabulary.
    monkeypatch.setattr(conditioning, "_JOINT_DIRECTIONS", 200)
    long_tail_model = low_rating.fit(many, split_size, vocabulary)
    assert (
        low_rating.fit(many.repartition(3, "user_id"), split_size, vocabulary)
        == long_tail_model
    )
    for fitted_model in (model, long_tail_model):
        coefs = np.append(
            fitted_model.terms["coefficient"], fitted_model.intercepts["coefficient"]
        )
        assert np.linalg.norm(coefs - optimum) <= 0.02 * np.linalg.norm(optimum)


def test_wider_preconditioner_reduces_parameter_search_passes(many, monkeypatch):
    pass_counts = []
    original_one_pass = linear._one_pass

    def run_and_count_pass(*args):
        pass_counts[-1] += 1
        return original_one_pass(*args)

    # Treat the same dataset as small, then as large, with a vocabulary exceeding _JOINT_DIRECTIONS.
    monkeypatch.setattr(linear, "_one_pass", run_and_count_pass)
    monkeypatch.setattr(conditioning, "_JOINT_DIRECTIONS", 100)
    validation_df = many.filter("user_id = '1'").withColumn(
        "split_name", lit("validation")
    )
    for row_threshold in (120_000, 5000):
        monkeypatch.setattr(conditioning, "_ROWS_TO_WIDEN", row_threshold)
        pass_counts.append(0)
        low_rating.parameter_search(many.union(validation_df), (5000,), (2,))
    assert pass_counts[1] <= 0.75 * pass_counts[0]


def test_wider_preconditioner_converges_quickly_and_is_deterministic(
    wordings, many, monkeypatch
):
    monkeypatch.setattr(conditioning, "_JOINT_DIRECTIONS", 100)
    monkeypatch.setattr(conditioning, "_ROWS_TO_WIDEN", 5000)
    labels = brute_force.low_rating_labels(wordings)
    split_size = low_rating.SplitSize(COPIES * len(labels), COPIES * int(labels.sum()))
    vocabulary = features.collect_vocabulary(features.fit_vocabulary(many))
    model = low_rating.fit(many, split_size, vocabulary)
    assert model.settings["iterations"][0] <= 40
    assert (
        low_rating.fit(many.repartition(3, "user_id"), split_size, vocabulary) == model
    )

    weights = COPIES * np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    optimum = newton_optimum(
        wordings, vocabulary, np.where(labels, 1, -1), weights, log_derivatives
    )
    coefs = np.append(model.terms["coefficient"], model.intercepts["coefficient"])
    assert np.linalg.norm(coefs - optimum) <= 0.02 * np.linalg.norm(optimum)
