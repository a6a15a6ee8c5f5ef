"""Test all queries and pipeline stages on dirty rows, conflicting column names and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from feedback_lake.llm import queries
from feedback_lake.operators.frames import from_dicts
from feedback_lake.session import temporary_settings
from tests.comparison import collect_rows
from tests.conftest import LARGE_TABLE_SETTINGS
from tests.llm.documents import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_dirty_rows,
    generate_text,
    split_words,
)

PER_DOCUMENT_QUERIES = [
    "secret_findings",
    "line_quality",
    "language_model_scores",
    "document_languages",
    "near_duplicate_groups",
    "token_file_contents",
    "personal_data_findings",
    "quality_scores",
]
STAGES = dict(corpus_pipeline.STAGES)
QUERY_NAMES = [*PER_DOCUMENT_QUERIES, "source_mix", "benchmark_overlaps", *STAGES]


def write_folder(spark, directory, rows):
    labels = [
        {"doc_id": n, "quality": [0, 1, 1, None, 7][n % 5]} for n in [*range(60), 1, 1]
    ]
    labels += [{"doc_id": None, "quality": 1}, {"doc_id": 2, "quality": 0}]
    items = [
        (1, generate_text(3)),
        (1, generate_text(3)),
        (None, generate_text("no id")),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    items = [{"item_id": item_id, "text": text} for item_id, text in items]
    tables = {
        "documents": make_documents_df(spark, rows).withColumns(
            {n: lit(n) for n in CONFLICTING_COLUMNS}
        ),
        "labels": from_dicts(spark, labels, "doc_id long, quality int, text string"),
        "benchmark": from_dicts(
            spark, items, "item_id long, text string, doc_id long, item int"
        ),
    }
    for name, df in tables.items():
        df.filter(lit(bool(rows))).write.parquet(f"{directory}/{name}.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all queries concurrently, since they mostly wait on small Spark jobs."""
    input_dirs = {
        dataset: write_folder(spark, tmp_path_factory.mktemp(dataset), rows)
        for dataset, rows in {
            "odd": make_dirty_rows(),
            "null": [{}, {}],
            "empty": [],
        }.items()
    }

    def run_query(name, input_dir):
        session = spark.newSession()
        with temporary_settings(session, LARGE_TABLE_SETTINGS):
            if name in STAGES:
                result_df = STAGES[name](
                    session, queries.read(session, input_dir), input_dir
                )
            else:
                result_df = getattr(queries, name)(session, input_dir)
            return result_df.dtypes, collect_rows(result_df)

    with ThreadPoolExecutor(4) as pool:
        futures = {
            (name, dataset): pool.submit(run_query, name, input_dir)
            for name in QUERY_NAMES
            for dataset, input_dir in input_dirs.items()
        }
        yield lambda name, dataset="odd": futures[name, dataset].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_empty_input_returns_same_schema_and_no_rows(results, name):
    assert results(name, "empty") == (results(name)[0], [])


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_handles_all_null_rows(results, name):
    expected_counts = {
        "benchmark_overlaps": 0,
        "quality_rules": 0,
        "simhash_near_dedup": 1,
    }
    assert len(results(name, "null")[1]) == expected_counts.get(name, 2)


@pytest.mark.parametrize("name", PER_DOCUMENT_QUERIES)
def test_returns_one_output_row_per_input_row(results, name):
    _, rows = results(name)
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row["doc_id"] for row in make_dirty_rows()
    )
    null_columns = {
        column for row in rows for column, value in row.items() if value is None
    }
    assert null_columns <= {"doc_id", "component_id", "reject_reason"}


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stages_preserve_extra_columns(results, name):
    columns, rows = results(name)
    assert [column for column, _ in columns] == [
        *make_dirty_rows()[0],
        *CONFLICTING_COLUMNS,
    ]
    assert rows and all(
        row[column] == column for row in rows for column in CONFLICTING_COLUMNS
    )


def removed_by_stage(results, stage):
    before, after = (
        Counter((row["doc_id"], row["text"]) for row in rows)
        for rows in (make_dirty_rows(), results(stage)[1])
    )
    assert not after - before
    return before - after


def test_quality_rules_remove_only_non_prose_rows(results):
    assert {doc_id for doc_id, _ in removed_by_stage(results, "quality_rules")} == {
        *range(9),
        10,
        None,
    }


def test_deduplication_keeps_one_row_per_group(results):
    blank_docs = {
        (r["doc_id"], r["text"])
        for r in make_dirty_rows()[1:]
        if not split_words(r["text"])
    }
    duplicate_counts = {(35, generate_text(24)): 2, (2**63 - 1, generate_text(0)): 1}
    assert (
        removed_by_stage(results, "simhash_near_dedup")
        == dict.fromkeys(blank_docs, 1) | duplicate_counts
    )


def test_decontamination_keeps_clean_rows_with_null_ids(results):
    expected = {(14, generate_text(3)): 1, (None, generate_text("no id")): 1}
    assert removed_by_stage(results, "benchmark_decontamination") == expected
    matches = [
        (row["doc_id"], row["item_id"]) for row in results("benchmark_overlaps")[1]
    ]
    assert Counter(matches) == {(14, 1): 1, (None, None): 1}
