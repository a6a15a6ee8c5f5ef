"""Corpus queries over the `documents`, `labels` and `benchmark` tables of a data directory."""

import os
import zlib
from itertools import pairwise
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, lpad

from feedback_lake.llm import secret_scan, spans
from feedback_lake.llm.corpus import Columns, is_held_out
from feedback_lake.llm.decontamination import find_contamination
from feedback_lake.llm.interpolated_lm import score_documents
from feedback_lake.llm.language_id import identify_languages, learn_dictionaries
from feedback_lake.llm.line_cleaning import assess_quality
from feedback_lake.llm.mixing import temperature_mix
from feedback_lake.llm.pii import detect_pii
from feedback_lake.llm.pii_labelers import RULE_KINDS
from feedback_lake.llm.quality_classifier import score_quality, train_quality_classifier
from feedback_lake.llm.simhash import group_near_duplicates
from feedback_lake.llm.token_files import map_stored_tokens, write_tokens
from feedback_lake.llm.words import Ragged
from feedback_lake.operators.frames import alias_columns
from feedback_lake.operators.scratch import scratch_path
from feedback_lake.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
QUALITY_THRESHOLD = 0.3
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the secrets found in each document by rules and compression-based detection."""
    docs = read(spark, data_dir)
    findings = secret_scan.scan_secrets(docs, secret_scan.find_common_identifiers(docs))
    return spans.summarize(findings, list(secret_scan.RULES))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the temperature-sampled training mix."""
    mix = temperature_mix(read(spark, data_dir), carry=["doc_id", "source"])
    samples = mix.draws.select("document.*", *mix.draws.drop("document").columns)
    return samples.withColumn("exponent", lit(mix.exponent))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removals and whether it passes the filter."""
    assessed = assess_quality(read(spark, data_dir))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return assessed.select(
        *leading_cols, *assessed.drop(*leading_cols, "clean_text").columns
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on 90% of the corpus."""
    return score_documents(
        read(spark, data_dir), ~is_held_out(LANGUAGE_MODEL_FOLDS)
    ).scores


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, accepting the prediction unless the margin is too small."""
    docs = read(spark, data_dir)
    held_out = is_held_out(CLASSIFIER_FOLDS)
    return identify_languages(docs, learn_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        *alias_columns(
            held_out=held_out, lang_pred=col("best_language"), score=col("confidence")
        ),
        "margin",
        col("language").alias("lang_accepted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = group_near_duplicates(read(spark, data_dir))
    return groups.select("doc_id", hex_fingerprint, "component_id", "component_size")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per contaminated document and matching benchmark item."""
    overlaps = find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return overlaps.drop("text_hash")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and return each document's position and checksum."""
    return store_and_verify_tokens(read(spark, data_dir))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII found in each document by rules and the span classifier."""
    return spans.summarize(detect_pii(read(spark, data_dir)).findings, RULE_KINDS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    docs = read(spark, data_dir)
    held_out = is_held_out(CLASSIFIER_FOLDS)
    weights = train_quality_classifier(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def store_and_verify_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, and read back each document's `start`, `n_tokens` and `ids_crc32`.

    By default, writes to a scratch path and loads the tokenizer from the local `$TOKENIZER_DIR`.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "tokens")
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    ).absolute()
    write_tokens(docs, folder, f"file:{tokenizer_path}", END_ID)
    return map_stored_tokens(spark, folder, _compute_checksums, "ids_crc32 long")


def _compute_checksums(ids: Ragged) -> Columns:
    return {
        "ids_crc32": [
            zlib.crc32(ids.values[start:end]) for start, end in pairwise(ids.bounds)
        ]
    }
