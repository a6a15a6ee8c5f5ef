"""Text quality classification with a byte-level CNN trained on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from feedback_lake.llm import byte_cnn
from feedback_lake.llm.corpus import Columns, annotate, bounded_sample, select_texts
from feedback_lake.operators.scratch import materialize


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8192,
    chunks_per_row: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> byte_cnn.Weights:
    """Train the model on the binary `quality` column of `labels`, joined to `docs` on `doc_id`.

    Training uses at most `sample_rows` labelled rows, sampled by hash, and at most
    `chunks_per_row` evenly spaced chunks of each: 16 MiB by default. The result is deterministic
    and does not depend on how the input is partitioned.

    Labels are ignored if they are null, not 0 or 1, conflicting or have no matching document.
    If fewer than two classes remain, the model predicts the smoothed positive rate for every text.
    """
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = labels_by_doc.agg(avg("quality").alias("label")).filter(
        "label IN (0, 1)"
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id"
    ).withColumn("pool", lit(0))
    matched_labels = materialize(matched_labels)
    sampled_labels = materialize(
        bounded_sample(
            matched_labels, "pool", {0: matched_labels.count() or 1}, sample_rows
        )
    )

    def sample_chunks(block: pa.Array) -> Columns:
        def select_evenly_spaced(chunks: np.ndarray) -> bytes:
            positions = np.linspace(
                0, len(chunks) - 1, min(len(chunks), chunks_per_row)
            )
            return chunks[positions.round().astype(int)].tobytes()

        return {
            "chunks": [select_evenly_spaced(chunks) for chunks in _chunk_texts(block)]
        }

    # `sampled_labels` has at most `sample_rows` rows. The limit keeps that bound with duplicate ids.
    labelled_docs = (
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .select("draw", "label", "text")
    )
    sample = annotate(labelled_docs, lambda: sample_chunks, "chunks binary").distinct()
    table = sample.orderBy(xxhash64("draw", "chunks")).limit(sample_rows).toArrow()
    documents = [
        np.frombuffer(chunks, np.uint8).reshape(-1, byte_cnn.CHUNK_BYTES)
        for chunks in table["chunks"].to_pylist()
    ]
    return byte_cnn.fit(documents, table["label"].to_numpy(), steps, seed)


def score_quality(docs: DataFrame, weights: byte_cnn.Weights) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability of label 1 given its full text.

    Requires no shuffle. Null and empty texts are scored as one chunk of padding, and duplicate rows
    each produce an output row.
    """

    def score_block(block: pa.Array) -> Columns:
        return {"score": byte_cnn.predict(weights, _chunk_texts(block))}

    return annotate(select_texts(docs), lambda: score_block, "score double")


def _chunk_texts(block: pa.Array) -> list[np.ndarray]:
    return [byte_cnn.chunk_text(text) for text in block.cast(pa.binary()).to_pylist()]
