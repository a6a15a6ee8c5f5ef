"""Test the pipeline end to end on a corpus with one injected test case per stage."""

import json
from collections import Counter

import corpus_pipeline
from feedback_lake.llm.token_files import read_tokens
from feedback_lake.operators.frames import from_dicts
from tests.comparison import collect_rows, collect_values
from tests.llm.documents import document, make_documents_df, generate_text


def test_pipeline_applies_every_stage(spark, tmp_path):
    item = generate_text("item", 30)
    rows = [document(n, generate_text(n), source="large") for n in range(100, 160)]
    rows += [document(n, generate_text(n), source="small") for n in range(10)]
    expected_dropped = {
        10: "Too short.",
        11: f"Home | News | Shop\n{generate_text(0)}",
        12: f"{generate_text(12)}\n{item}",
    }
    rows += [
        document(doc_id, text, source="small")
        for doc_id, text in expected_dropped.items()
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = from_dicts(
        spark, [{"item_id": 1, "text": item}], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    output_dir = tmp_path / "tokens"
    output_rows = collect_rows(
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir)), "start"
    )
    doc_counts = Counter(row["doc_id"] for row in output_rows)
    assert not doc_counts.keys() & expected_dropped.keys()
    assert {doc_counts[n] for n in range(10)} == {2, 3}
    assert {doc_counts[n] for n in range(100, 160)} == {0, 1}
    assert collect_values(read_tokens(spark, str(output_dir)), "doc_id") == [
        row["doc_id"] for row in output_rows
    ]
    assert json.loads((output_dir / "manifest.json").read_text())["documents"] == len(
        output_rows
    )
