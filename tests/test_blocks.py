"""Feature blocks cross from Python to the JVM once, after the task has consumed all its input."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from feedback_lake.models.blocks import build_feature_blocks, unpack_block
from feedback_lake.operators.frames import from_dicts

# Synthetic test data.
REVIEWS = [
    {"label": 1, "review_text": "Broke!"},
    {"label": 0, "review_text": "unheard of"},
]


def vocabulary(size):
    terms = [*(f"aa{i}" for i in range(size - 1)), "broke"]
    return pa.table({"term": terms, "idf": [1.0] * size})


@pytest.fixture
def reviews(spark):
    return from_dicts(spark, REVIEWS, "label int, review_text string")


def test_task_consumes_all_input_before_yielding_a_block(reviews, monkeypatch):
    captured_funcs = []
    original_map_in_arrow = type(reviews).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(reviews), "mapInArrow", spy_map_in_arrow)
    build_feature_blocks(reviews, vocabulary(3), col("label"))
    input_batches = iter([pa.RecordBatch.from_pylist(REVIEWS)] * 3)
    output_batches = captured_funcs[0](input_batches)
    first_batch = next(output_batches)
    assert list(input_batches) == []
    assert list(output_batches) == [first_batch, first_batch]


def test_block_lineage_has_no_python_rdd(reviews):
    blocks = build_feature_blocks(reviews, vocabulary(3), col("label"))
    assert b"PythonRDD" not in blocks.toDebugString()


@pytest.mark.parametrize("size", [3, 300, 70_000])
def test_blocks_preserve_rows_with_any_vocabulary_size_and_empty_partitions(
    reviews, size
):
    skewed_df = reviews.repartition(3, lit(0)).sortWithinPartitions("label")
    (block,) = build_feature_blocks(skewed_df, vocabulary(size), col("label")).collect()
    (arrays,) = unpack_block(block)
    assert [array.tolist() for array in arrays] == [
        [0, 1],
        [1, 2],
        [size, size - 1, size],
        [1, 1, 1],
    ]
