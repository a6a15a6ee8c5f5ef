"""Verify that a training pass collects only the aggregated gradient, regardless of task count."""

import pickle

import pytest
from pyspark import RDD

from feedback_lake.models import linear
from feedback_lake.queries import training as queries
from tests.builders import (
    line_rows,
    with_source_rows,
    product_line,
    review_line,
    make_sentiment_reviews,
    write_tables,
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    # The reviews, products and saved model are synthetic test data.
    reviews = make_sentiment_reviews(400)
    return write_tables(
        tmp_path_factory.mktemp("traffic"),
        raw_reviews=with_source_rows(reviews),
        review_lines=line_rows([review_line(**review) for review in reviews]),
        product_lines=line_rows([product_line(f"P{index}") for index in range(30)]),
        past_model_terms=[{"term": "superb", "idf": 1.0, "coefficient": 9.0}],
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "query",
    [
        queries.low_rating_test_predictions,
        queries.low_rating_term_weights,
        queries.low_rating_temporal_holdout,
        queries.model_release_job,
        queries.raw_to_risk_job,
    ],
)
def test_training_pass_collects_single_aggregated_gradient(
    spark, tables, query, monkeypatch
):
    original_one_pass = linear._one_pass
    original_collect = RDD.collect
    collected = []

    def spy_collect(rdd):
        collected.append(original_collect(rdd))
        return collected[-1]

    def check_and_stop(blocks, points, *settings):
        monkeypatch.setattr(RDD, "collect", spy_collect)
        ((_, gradient),) = original_one_pass(blocks, points, *settings)
        assert blocks.getNumPartitions() > 1
        assert gradient.nbytes < len(pickle.dumps(collected)) < 1.5 * gradient.nbytes
        ((_, single_task_gradient),) = original_one_pass(
            blocks.coalesce(1), points, *settings
        )
        assert gradient.tolist() == single_task_gradient.tolist()
        raise InterruptedError

    monkeypatch.setattr(linear, "_MIN_ROWS_PER_TASK", 10)
    monkeypatch.setattr(linear, "_one_pass", check_and_stop)
    with pytest.raises(InterruptedError):
        query(spark, tables)
