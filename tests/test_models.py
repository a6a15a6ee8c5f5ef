"""Tests for the classifiers against a converged reference implementation and on held-out data."""

import itertools
import json
from collections import Counter

import numpy as np
import pytest

from feedback_lake.errors import ConvergenceError, TrainingInputError
from feedback_lake.jobs import releases, scoring, training
from feedback_lake.models import features, linear, low_rating, star_rating
from feedback_lake.models.text_model import TextModel
from feedback_lake.operators.frames import as_dict, from_dicts
from feedback_lake.operators.scratch import materialize
from feedback_lake.plans import gold
from feedback_lake.queries import inputs
from feedback_lake.queries import training as queries
from feedback_lake.schemas import MODEL_TERMS
from feedback_lake.sources.predictions import read_predictions
from feedback_lake.sources.splits import TRAINING_INPUT_SCHEMA, read_split
from feedback_lake.sources.tables import read_table, table_path
from feedback_lake.sources.versions import VersionedTable
from tests import brute_force
from tests.brute_force import Features, low_rating_labels
from tests.builders import (
    with_source_rows,
    read_rows,
    read_text,
    make_sentiment_reviews,
    write_rows,
)
from tests.comparison import assert_same_rows, collect_rows, collect_values


def group_by_split(facts):
    split_names = ("train", "validation", "test")
    return {
        name: [fact for fact in facts if fact["split_name"] == name]
        for name in split_names
    }


class ReferenceModel:
    """Fully converged reference classifier that the trained model should match."""

    def __init__(self, train_rows, **vocabulary_settings):
        self.idf = brute_force.vocabulary(train_rows, **vocabulary_settings)
        self.coefficients = brute_force.fit_reference_classifier(train_rows, self.idf)

    def probabilities(self, reviews):
        return Features(reviews, self.idf).probabilities(self.coefficients)

    def roc_area(self, reviews):
        return brute_force.roc_area(
            low_rating_labels(reviews), self.probabilities(reviews)
        )


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def lake(request):
    input_dir = request.getfixturevalue(request.param)
    splits = group_by_split(brute_force.facts(read_rows(input_dir, "raw_reviews")))
    return input_dir, splits, ReferenceModel(splits["train"])


def test_trained_coefficients_match_reference_model(spark, lake):
    input_dir, _, reference = lake
    weights = collect_rows(queries.low_rating_term_weights(spark, input_dir), "term")
    assert {row["term"]: row["idf"] for row in weights} == pytest.approx(reference.idf)
    optimum = reference.coefficients[:-1]
    distance = np.linalg.norm([row["coefficient"] for row in weights] - optimum)
    assert distance <= 0.03 * np.linalg.norm(optimum)
    ranked = sorted(weights, key=lambda row: (-row["coefficient"], row["term"]))
    assert [row["risk_rank"] for row in ranked] == list(range(1, len(weights) + 1))


def test_held_out_probabilities_match_reference_model(spark, lake):
    input_dir, splits, reference = lake
    test_rows = sorted(splits["test"], key=lambda fact: fact["review_id"])
    result = collect_rows(
        queries.low_rating_test_predictions(spark, input_dir), "review_id"
    )
    columns = ("review_id", "user_id", "parent_asin", "rating")
    assert [[row[c] for c in columns] for row in result] == [
        [f[c] for c in columns] for f in test_rows
    ]
    probabilities = np.array([row["probability_low_rating"] for row in result])
    assert np.abs(probabilities - reference.probabilities(test_rows)).mean() < 0.005
    predicted_low = np.array([row["predicted_low_rating"] for row in result], bool)
    assert probabilities[~predicted_low].max() <= probabilities[predicted_low].min()


def test_published_metrics_match_reference_model(spark, lake):
    input_dir, splits, reference = lake
    report = as_dict(queries.low_rating_training_job(spark, input_dir))
    assert [report[f"{name}_rows"] for name in splits] == [
        len(rows) for rows in splits.values()
    ]
    assert report["vocabulary_size"] == len(reference.idf)
    assert (
        report["true_positive"] + report["false_negative"]
        == low_rating_labels(splits["test"]).sum()
    )
    assert report["roc_auc"] == pytest.approx(
        reference.roc_area(splits["test"]), abs=0.01
    )
    labels = low_rating_labels(splits["validation"])
    scores = reference.probabilities(splits["validation"])
    predictions = [scores >= threshold_pct / 100 for threshold_pct in range(5, 96)]
    best_f1 = max(
        2 * (pred & labels).sum() / (pred.sum() + labels.sum()) for pred in predictions
    )
    assert report["validation_f1"] == pytest.approx(best_f1, abs=0.02)


def test_temporal_holdout_trains_only_on_earlier_years(spark, small_dir):
    facts = brute_force.facts(read_rows(small_dir, "raw_reviews"))
    train_rows = [fact for fact in facts if fact["review_year"] <= 2021]
    reference = ReferenceModel(train_rows)
    facts_by_month = {}
    for fact in facts:
        if fact["review_year"] >= 2023:
            facts_by_month.setdefault(f"{fact['review_ts']:%Y-%m}", []).append(fact)
    result = collect_rows(
        queries.low_rating_temporal_holdout(spark, small_dir), "review_month"
    )
    assert [row["review_month"] for row in result] == sorted(facts_by_month)
    for row in result:
        test_rows = facts_by_month[row["review_month"]]
        assert (row["train_rows"], row["vocabulary_size"]) == (
            len(train_rows),
            len(reference.idf),
        )
        assert (row["test_rows"], row["actual_low_rows"]) == (
            len(test_rows),
            low_rating_labels(test_rows).sum(),
        )
        assert row["roc_auc"] == pytest.approx(reference.roc_area(test_rows), abs=0.05)


def test_parameter_search_selects_best_hyperparameters(spark, small_dir):
    splits = group_by_split(brute_force.facts(read_rows(small_dir, "raw_reviews")))
    result = collect_rows(queries.low_rating_parameter_search(spark, small_dir))
    assert len({(row["max_features"], row["min_df"]) for row in result}) == 4
    for row in result:
        params = {name: row[name] for name in ("max_features", "min_df")}
        reference = ReferenceModel(splits["train"], **params)
        assert row["vocabulary_size"] == len(reference.idf)
        expected_auc = reference.roc_area(splits["validation"])
        assert row["validation_roc_auc"] == pytest.approx(expected_auc, abs=0.02)
    result.sort(
        key=lambda row: (-row["validation_f1"], row["max_features"], -row["min_df"])
    )
    assert [row["selected"] for row in result] == [True, False, False, False]


@pytest.fixture(scope="module")
def made_up_facts():
    return brute_force.facts(with_source_rows(make_sentiment_reviews(400)))


def test_training_is_deterministic_after_repartitioning_and_cache_eviction(
    spark, data_dir, monkeypatch
):
    training_df = materialize(gold.model_training(inputs.facts(spark, data_dir)))
    rating_counts = Counter(collect_values(training_df, "rating"))
    split_size = low_rating.SplitSize(
        rating_counts.total(), rating_counts[1] + rating_counts[2]
    )

    def fit_models(df):
        vocabulary = features.collect_vocabulary(features.fit_vocabulary(df))
        return low_rating.fit(df, split_size, vocabulary), star_rating.fit(
            df, rating_counts
        )

    expected = fit_models(training_df)
    original_one_pass = linear._one_pass
    pass_counter = itertools.count()

    def evict_cached_blocks_once(*args):
        if next(pass_counter) == 3:
            jsc = spark.sparkContext._jsc
            for rdd_id in list(jsc.getPersistentRDDs()):
                jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return original_one_pass(*args)

    monkeypatch.setattr(linear, "_one_pass", evict_cached_blocks_once)
    assert fit_models(training_df.repartition(5, "user_id")) == expected


def test_star_model_minimises_weighted_squared_hinge_loss(spark, made_up_facts):
    ratings = np.array([fact["rating"] for fact in made_up_facts])
    training_df = from_dicts(spark, made_up_facts, TRAINING_INPUT_SCHEMA)
    model = star_rating.fit(training_df, Counter(ratings.tolist()))
    matrix = Features(made_up_facts, brute_force.vocabulary(made_up_facts))
    weights = len(ratings) / (5 * np.bincount(ratings)[ratings])
    for stars, (name, intercept) in enumerate(model.intercepts.items(), 1):
        coefs = np.append(model.terms[name], intercept)
        signs = np.where(ratings == stars, 1, -1)
        hinge_loss = np.maximum(1 - signs * matrix.times(coefs), 0)
        gradient = coefs - matrix.transposed_times(2 * weights * signs * hinge_loss)
        assert np.linalg.norm(gradient) < 0.1 * np.linalg.norm(coefs)


def test_star_model_converges_for_every_class(spark, large_dir, tmp_path):
    reviews_df = materialize(gold.model_features(inputs.facts(spark, large_dir)))
    training.publish_star_model(reviews_df, str(tmp_path))
    saved_metrics = json.loads((tmp_path / "metrics.json").read_text())
    assert saved_metrics["converged"] and len(saved_metrics["iterations"]) == 5
    assert max(saved_metrics["iterations"]) > 40


def test_fit_raises_at_max_iterations(spark, made_up_facts, monkeypatch):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 3)
    rating_counts = Counter(fact["rating"] for fact in made_up_facts)
    with pytest.raises(ConvergenceError):
        star_rating.fit(
            from_dicts(spark, made_up_facts, TRAINING_INPUT_SCHEMA), rating_counts
        )


@pytest.mark.parametrize(
    ("found", "false_alarms", "wins"),
    [(8, 3, True), (9, 4, True), (8, 4, False), (7, 0, False)],
)
def test_release_requires_higher_f1_without_recall_regression(
    found, false_alarms, wins
):
    champion = {"true_positive": 8, "false_positive": 4, "actual_low_rows": 10}
    challenger = champion | {"true_positive": found, "false_positive": false_alarms}
    assert releases.outperforms(challenger, champion) == wins


def test_release_promotes_only_better_models_and_supports_rollback(
    spark, made_up_facts, tmp_path
):
    schema = f"{TRAINING_INPUT_SCHEMA.toDDL()}, split_name string"
    training_dir, model_dir, output_dir = (
        str(tmp_path / name) for name in ("training", "models", "scores")
    )
    from_dicts(spark, made_up_facts, schema).write.parquet(training_dir)
    terms = [{"term": "superb", "idf": 1.0, "coefficient": 9.0}]
    baseline_path = write_rows(tmp_path / "poor.parquet", terms, MODEL_TERMS)
    first = releases.release_model(
        spark, training_dir, training_dir, model_dir, output_dir, baseline_path
    )
    second = releases.release_model(
        spark, training_dir, training_dir, model_dir, output_dir, baseline_path
    )
    assert [(v["version_no"], v["released"]) for v in first["versions"]] == [
        (1, False),
        (2, True),
    ]
    assert [(v["version_no"], v["released"]) for v in second["versions"]] == [
        (2, True),
        (3, False),
    ]
    assert first["versions"][0]["flagged_rows"] == sum(
        "superb" in fact["review_text"].lower() for fact in made_up_facts
    )
    assert TextModel.load(spark, model_dir).settings["training_path"] == training_dir

    released = collect_rows(VersionedTable(spark, output_dir).read(), "review_id")
    assert {row["version_no"] for row in released} == {2} and len(released) == len(
        made_up_facts
    )
    releases.roll_back_model(spark, model_dir, 1, training_dir, output_dir)
    assert len(TextModel.load(spark, model_dir).terms) == 1
    releases.roll_back_model(spark, model_dir, 2, training_dir, output_dir)
    assert (
        collect_rows(VersionedTable(spark, output_dir).read(), "review_id") == released
    )


def test_explanations_match_for_model_too_large_to_broadcast(spark, small_dir):
    model = inputs.saved_model(spark, small_dir)
    facts_df = inputs.facts(spark, small_dir)
    distributed_model = TextModel(
        model.term_frame(spark), model.intercepts, model.settings
    )
    assert_same_rows(
        *[
            collect_rows(low_rating.explain_flagged_reviews(facts_df, m))
            for m in (distributed_model, model)
        ]
    )


def write_splits(base_dir, splits):
    for name, rows in splits.items():
        write_rows(base_dir / name / "part-0", rows, TRAINING_INPUT_SCHEMA)
    return [str(base_dir / name) for name in splits]


def test_published_model_reloads_and_has_no_test_label_leakage(
    spark, made_up_facts, tmp_path
):
    splits = group_by_split(made_up_facts)
    model_dir = str(tmp_path / "model")
    split_dirs = write_splits(tmp_path / "a", splits)
    report = training.train_low_rating(
        spark, *split_dirs, model_dir, str(tmp_path), "first", 60
    )
    assert json.loads((tmp_path / "first" / "metrics.json").read_text()) == report
    assert report["vocabulary_size"] == 60
    assert read_text(tmp_path / "first" / "confusion_matrix", "*.csv").splitlines() == [
        "actual,predicted_0,predicted_1",
        f"actual_0,{report['true_negative']},{report['false_positive']}",
        f"actual_1,{report['false_negative']},{report['true_positive']}",
    ]

    splits["test"] = [
        {**fact, "low_rating": 1 - fact["low_rating"]} for fact in splits["test"]
    ]
    flipped_dirs = write_splits(tmp_path / "b", splits)
    training.train_low_rating(
        spark, *flipped_dirs, model_dir, str(tmp_path), "second", 60
    )
    columns = ["review_id", "predicted_low_rating", "probability_low_rating"]
    published_df = read_predictions(spark, str(tmp_path / "first" / "predictions"))
    for version in (1, 2):
        model = TextModel.load(spark, model_dir, version)
        rescored_df = low_rating.score(read_split(spark, split_dirs[2]), model)
        assert collect_values(rescored_df, *columns) == collect_values(
            published_df, *columns
        )


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        ({"low_rating": 0}, "of which 0 are low"),
        ({"review_text": " \t"}, "[1-9][0-9]* lack text"),
        ({"low_rating": 2}, "[1-9][0-9]* have an invalid label"),
    ],
)
def test_training_rejects_invalid_split(
    spark, made_up_facts, tmp_path, damage, complaint
):
    splits = group_by_split(made_up_facts)
    splits["validation"] = [{**fact, **damage} for fact in splits["validation"]]
    split_dirs = write_splits(tmp_path, splits)
    output_dir = str(tmp_path / "out")
    checks = training.check_splits(spark, *split_dirs)
    assert [checks[name]["usable"] for name in splits] == [True, False, True]
    with pytest.raises(TrainingInputError, match=f"validation has .*{complaint}"):
        training.train_low_rating(spark, *split_dirs, output_dir, output_dir, "job")
    assert not (tmp_path / "out").exists()


@pytest.mark.usefixtures("without_broadcasts")
def test_scores_match_for_model_too_large_to_broadcast(spark, odd_dir):
    model = inputs.saved_model(spark, odd_dir)
    facts_df = inputs.facts(spark, odd_dir)
    terms_df = read_table(spark, odd_dir, "past_model_terms")
    distributed_model = TextModel.from_frame(
        terms_df, model.intercepts, model.settings, max_broadcast_terms=1
    )
    assert_same_rows(
        *[
            collect_rows(low_rating.score(facts_df, m))
            for m in (distributed_model, model)
        ]
    )


def test_rescoring_overwrites_existing_scores(spark, odd_dir, tmp_path):
    facts_df = inputs.facts(spark, odd_dir)
    facts_df.write.parquet(str(tmp_path / "facts"))
    paths = (
        str(tmp_path / "facts"),
        table_path(odd_dir, "past_model_terms"),
        str(tmp_path),
    )
    first_report = scoring.score_reviews(spark, *paths)
    assert scoring.score_reviews(spark, *paths) == first_report
    assert first_report["scored"] == facts_df.count() > first_report["flagged"] > 0


def test_stratified_rating_split_meets_quotas(spark, odd_dir):
    facts = brute_force.facts(read_rows(odd_dir, "raw_reviews"))
    result = collect_rows(queries.stratified_rating_split(spark, odd_dir))
    assert_same_rows(
        result, [{key: f[key] for key in ("review_id", "rating")} for f in facts]
    )
    test_counts = Counter(
        row["rating"] for row in result if row["split_name"] == "test"
    )
    assert test_counts == {row["rating"]: row["rating_test_rows"] for row in result}
    assert test_counts.total() == -(-len(facts) // 5)


def test_star_model_outperforms_majority_class_baseline(spark, data_dir):
    rating_counts = Counter(
        f["rating"] for f in brute_force.facts(read_rows(data_dir, "raw_reviews"))
    )
    result = collect_rows(queries.star_rating_training_job(spark, data_dir))
    assert {
        row["rating"]: row["training_rows"] + row["test_rows"] for row in result
    } == rating_counts
    for row in result:
        assert (
            sum(row[f"predicted_{stars}"] for stars in rating_counts)
            == row["test_rows"]
        )
    majority_share = max(rating_counts.values()) / rating_counts.total()
    assert result[0]["macro_f1"] >= 2 * majority_share / (1 + majority_share) / 5 + 0.15


@pytest.mark.parametrize("ratings", [(1, 2, 3, 4, 5), (2, 5), (4,)])
def test_saved_star_model_reproduces_confusion_matrix(
    spark, made_up_facts, tmp_path, ratings
):
    rows = [fact for fact in made_up_facts if fact["rating"] in ratings]
    path = write_rows(tmp_path / "features.parquet", rows, TRAINING_INPUT_SCHEMA)
    report = training.train_star_rating(spark, path, str(tmp_path))
    assert json.loads((tmp_path / "metrics.json").read_text()) == report
    assert report["accuracy"] > 0.7

    test_df = star_rating.split_by_rating(spark.read.parquet(path)).filter(
        "split_name = 'test'"
    )
    predictions_df = star_rating.predict(
        test_df, TextModel.load(spark, str(tmp_path / "model"))
    )
    counts = Counter(collect_values(predictions_df, "rating", "predicted_rating"))
    assert read_text(tmp_path / "confusion_matrix", "*.csv").splitlines()[1:] == [
        ",".join(
            [f"actual_{actual}", *[str(counts[actual, pred]) for pred in range(1, 6)]]
        )
        for actual in range(1, 6)
    ]
