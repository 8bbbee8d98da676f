"""Round-trip and tokenizer parity tests for Simple-8b encoding, shards and token directories."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetpulse.llm import queries, tables, word_encoder
from fleetpulse.llm.shards import Shard, ShardWriter
from fleetpulse.llm.simple8b import MIN_ESCAPED_ID, pack, unpack
from fleetpulse.llm.token_files import read_token_files, write_token_files
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return tables.resolve_tokenizer_path(queries.WORD_BPE_TOKENIZER)


def reference_token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def expected_round_trip_rows(path: str, rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    expected, offset = [], 0
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(path, [text for _, text in rows])
    ):
        expected.append(
            (doc_id, offset, len(ids) + 1, np.array([*ids, 2], "<u4").tobytes())
        )
        offset += len(ids) + 1
    return expected


def test_packed_words_match_hand_computed_values():
    packed = pack(np.array([0, 1, 2, 30_000, MIN_ESCAPED_ID, 40_000, 5], np.uint32))
    assert packed.words.tolist() == [
        12 << 60 | 30_001 << 45 | 3 << 30 | 2 << 15 | 1,
        13 << 60 | 6 << 40 | 40_001 << 20 | 0,
    ]
    assert packed.escapes.tolist() == [MIN_ESCAPED_ID]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8))
def test_packing_round_trips_runs_of_any_bit_width(runs):
    rng = np.random.default_rng(0)
    chunks = [rng.integers(0, 2**bits, length) for bits, length in runs]
    boundary_ids = [2**32 - 1, MIN_ESCAPED_ID - 1] if runs else []
    ids = np.concatenate([boundary_ids, *chunks]).astype(np.uint32)
    words, escapes, _ = pack(ids)
    assert unpack(words, escapes).tolist() == ids.tolist()


def test_shard_supports_random_access_and_rejects_truncated_data():
    rng = np.random.default_rng(1)
    output = pa.BufferOutputStream()
    ids = (2 ** rng.uniform(0, 24, 9000)).astype(np.uint32)
    writer = ShardWriter(output)
    for doc_id, chunk in enumerate(np.split(ids, [1500, 1500, 5596])):
        writer.append(pa.array([doc_id]), np.array([len(chunk)]), chunk)
    writer.finish()
    content = output.getvalue()
    shard = Shard(pa.BufferReader(content))
    assert shard.offsets.tolist() == [0, 1500, 1500, 5596, 9000]
    for start, end in [
        (0, 9000),
        (1024, 1500),
        (9000, 9000),
        *np.sort(rng.integers(0, 9000, (50, 2))),
    ]:
        assert shard.read(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError, match="not a complete"):
        Shard(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("name", [queries.WORD_BPE_TOKENIZER, "byte_bpe_50k.json"])
def test_word_encoder_matches_tokenizer_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(word_encoder, "_CACHE_BYTES", 2000)
    path = tables.resolve_tokenizer_path(name)
    encoder = word_encoder.WordEncoder(Path(path).read_text("utf-8"))
    for texts in (
        [None],
        [random_text(1, 20)],
        [random_text(1, 30), " ́a"],
        EDGE_CASE_TEXTS,
        [random_text(1, 40)],
    ):
        assert encoder.encode(
            pa.array(texts, pa.string())
        ).to_pylist() == reference_token_ids(path, texts)


def test_word_encoder_matches_tokenizer_for_words_sharing_a_stem(tokenizer_path):
    rng = np.random.default_rng(2)
    characters = list("aAsJÉéßİΣ1'.,!&- \u030c\u00a0")
    texts = ["".join(rng.choice(characters, rng.integers(1, 7))) for _ in range(20_000)]
    encoder = word_encoder.WordEncoder(Path(tokenizer_path).read_text("utf-8"))
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer_path, texts
    )


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tokenizer_path, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [*edge_case_rows(), *((2**62 - n**5, random_text(n, 20)) for n in range(60))]
    docs = with_clashing_columns(make_corpus(session, rows))
    output_dir = tmp_path / "my tokens"
    write_token_files(docs, str(output_dir), tokenizer_path, 2, shard_tokens=100)
    assert len(list(output_dir.glob("*.s8b"))) > 8

    (output_dir / "tokens-of-a-lost-task.s8b").write_bytes(b"half a shard")
    assert_same_rows(
        read_token_files(spark, str(output_dir)),
        expected_round_trip_rows(tokenizer_path, rows),
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), tokenizer_path, 2)


def test_empty_corpus_writes_empty_manifest(
    spark, no_documents, tokenizer_path, tmp_path
):
    write_token_files(no_documents, str(tmp_path), tokenizer_path, 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_generated_corpus_index_matches_reference(
    spark, generated_tables, generated_documents, tokenizer_path
):
    rows = expected_round_trip_rows(
        tokenizer_path, [(doc["doc_id"], doc["text"]) for doc in generated_documents]
    )
    expected = [(*row, zlib.crc32(ids)) for *row, ids in rows]
    assert_same_rows(queries.token_file_index(spark, generated_tables), expected)
