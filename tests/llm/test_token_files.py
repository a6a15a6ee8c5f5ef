"""Token files round-trip the exact token IDs produced by the tokenizer."""

import json
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedback_lake.errors import OutputExistsError
from feedback_lake.llm import queries
from feedback_lake.llm.planes import compress_planes, restore_planes
from feedback_lake.llm.token_files import (
    TokenFormat,
    read_chunks,
    read_index,
    read_tokens,
    write_tokens,
)
from feedback_lake.llm.tokenizing import build_batch_encoder, encodes_word_by_word
from tests.comparison import collect_rows
from tests.llm.documents import (
    document,
    make_documents_df,
    make_documents,
    make_dirty_rows,
    generate_text,
)

WORD_LEVEL, BYTE_LEVEL = (
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
EDGE_CASE_STRINGS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "It's",
    "'LL",
    "ΟΔΟΣ",
    "İ",
    "é",
    "́",
    "Éß",
]
EDGE_CASE_STRINGS += [*"  \n\x00\x1c\x85\xa0.-×👍", "word", "!?", "12"]
LATIN = st.characters(max_codepoint=0x17F)
PIECES = st.sampled_from(EDGE_CASE_STRINGS) | LATIN | st.characters(codec="utf-8")


@pytest.fixture(scope="module")
def encoders():
    return Tokenizer.from_file(str(WORD_LEVEL)), build_batch_encoder(
        WORD_LEVEL.read_text()
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(PIECES, max_size=25).map("".join), max_size=4))
def test_word_by_word_encoding_matches_full_text_encoding(encoders, texts):
    tokenizer, encode = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode(pa.array(texts, pa.string())).to_arrow().to_pylist() == expected


def test_only_word_level_tokenizer_encodes_word_by_word():
    tokenizer_configs = [
        json.loads(path.read_text()) for path in (WORD_LEVEL, BYTE_LEVEL)
    ]
    assert list(map(encodes_word_by_word, tokenizer_configs)) == [True, False]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)),
    st.sampled_from(["bit", "byte"]),
)
def test_plane_compression_round_trips(values, layout):
    frames = compress_planes(np.array(values, np.int64), layout)
    assert restore_planes(frames, len(values), layout).tolist() == values


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("path", "layout"), [(WORD_LEVEL, "bit"), (BYTE_LEVEL, "byte")]
)
def test_token_files_contain_all_documents_in_order(spark, tmp_path, path, layout):
    output_dir = str(tmp_path / "my tokens 100%")
    tokenizer = Tokenizer.from_file(str(path))
    token_format = TokenFormat(layout, chunk_ids=999, shard_text_bytes=2000)
    manifest = write_tokens(
        make_documents_df(spark, make_dirty_rows()),
        output_dir,
        str(path),
        70_000,
        token_format,
    )
    stored_rows = collect_rows(read_tokens(spark, output_dir), "start")
    expected = [
        (
            row["doc_id"],
            tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
        )
        for row in make_dirty_rows()
    ]
    assert sorted((str(row["doc_id"]), row["ids"]) for row in stored_rows) == sorted(
        (str(doc_id), [*token_ids, 70_000]) for doc_id, token_ids in expected
    )
    doc_ids = [row["doc_id"] for row in stored_rows]
    assert doc_ids == [None] * 3 + sorted(doc_ids[3:])
    *offsets, total_tokens = accumulate(
        (row["n_tokens"] for row in stored_rows), initial=0
    )
    assert ([row["start"] for row in stored_rows], manifest["ids"]) == (
        offsets,
        total_tokens,
    )
    assert manifest["shards"] > 5


@pytest.mark.usefixtures("without_broadcasts")
def test_duplicate_rows_are_distributed_across_tasks(spark, tmp_path, encoders):
    tokenizer, _ = encoders
    docs_df = make_documents_df(spark, [document(7, generate_text(7))] * 200, 4)
    output_dir = str(tmp_path / "tokens")
    assert write_tokens(docs_df, output_dir, str(WORD_LEVEL), 2)["shards"] > 1
    token_ids = [*tokenizer.encode(generate_text(7), add_special_tokens=False).ids, 2]
    actual = [
        (row["start"], row["ids"])
        for row in collect_rows(read_tokens(spark, output_dir), "start")
    ]
    assert actual == [(i * len(token_ids), token_ids) for i in range(200)]


def test_chunks_are_read_independently_and_corruption_is_detected(spark, tmp_path):
    docs_df = make_documents_df(spark, make_documents([generate_text(1, 500)]))
    output_dir = tmp_path / "tokens"
    write_tokens(
        docs_df, str(output_dir), str(WORD_LEVEL), 2, TokenFormat(chunk_ids=100)
    )
    # Simulate a partial shard left behind by a failed task attempt.
    (output_dir / "shards" / "unfinished.bin").write_bytes(b"half a shard")
    (stored_doc,), (shard,) = (
        collect_rows(read(spark, str(output_dir))) for read in (read_tokens, read_index)
    )
    assert {chunk["n_ids"] for chunk in shard["chunks"][:-1]} == {100}

    shard_path = output_dir / "shards" / shard["file"]
    content = bytearray(shard_path.read_bytes())
    content[30] ^= 1
    shard_path.write_bytes(content)
    fourth_chunk = read_chunks(f"file:{shard_path}", shard["chunks"][3:4], "byte")
    assert fourth_chunk.tolist() == stored_doc["ids"][300:400]
    with pytest.raises(zstandard.ZstdError):
        read_chunks(f"file:{shard_path}", shard["chunks"][:1], "byte")
    with pytest.raises(OutputExistsError):
        write_tokens(docs_df, str(output_dir), str(WORD_LEVEL), 2)


def test_sample_document_checksums_match_tokenizer_output(spark, small_dir, encoders):
    tokenizer, _ = encoders
    stored_rows = collect_rows(queries.token_file_contents(spark, small_dir), "start")
    for doc, row in zip(
        collect_rows(queries.read(spark, small_dir), "doc_id"), stored_rows, strict=True
    ):
        token_ids = [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2]
        checksum = zlib.crc32(np.array(token_ids, "<u4"))
        assert (row["doc_id"], row["ids_crc32"]) == (doc["doc_id"], checksum)
