"""Build token files from raw documents: clean, deduplicate, decontaminate, mix and tokenize.

    python corpus_pipeline.py DATA_DIR TOKEN_FOLDER

Each stage takes (spark, docs, sf_dir), and all but the last preserve the columns of `docs`.
Every stage handles nulls in any column, duplicate rows and empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.llm.decontamination import drop_contaminated
from feedback_lake.llm.line_cleaning import clean_documents
from feedback_lake.llm.mixing import mix_documents
from feedback_lake.llm.queries import read, store_and_verify_tokens
from feedback_lake.llm.simhash import drop_near_duplicates
from feedback_lake.operators.scratch import materialize_step, scratch_path
from feedback_lake.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents."""
    return clean_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a `benchmark` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones.

    Null is treated as its own source. Upsampled rows keep their original id.
    """
    return mix_documents(docs)


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each row's token ids and return its location and checksum, read back from the files."""
    return store_and_verify_tokens(docs, folder)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_copies),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage.

    Token files are written to `token_folder`, which defaults to a scratch directory that is
    removed when the application ends.
    """
    token_folder = token_folder or scratch_path(spark, "tokens")
    docs = read(spark, sf_dir)
    for _, stage in STAGES:
        stage_kwargs = {"folder": token_folder} if stage is write_token_files else {}
        docs = materialize_step(
            spark, partial(stage, spark, docs, sf_dir, **stage_kwargs)
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("token_folder", help="new folder for the token files")
    args = parser.parse_args()
    result_df = run(build_session(), args.data_dir, args.token_folder)
    print(f"{result_df.count()} documents stored in {args.token_folder}")


if __name__ == "__main__":
    main()
