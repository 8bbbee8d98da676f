"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib

import pytest
import tiktoken

from fleetpulse.llm import bpe, queries, tables
from tests.building import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import (
    make_corpus,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(tables.resolve_tokenizer_path(queries.BYTE_BPE_RANKS))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    reference_encoding = tiktoken.Encoding(
        "expected", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


def test_edge_case_texts_match_tiktoken_and_round_trip_across_blocks(
    spark, ranks, expected_ids
):
    rows = [*edge_case_rows(), *((100 + n, random_text(n % 7, 50)) for n in range(40))]
    encoded = bpe.encode(
        with_clashing_columns(make_corpus(spark, rows)), ranks, block_bytes=500
    )
    expected = [
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert_same_rows(bpe.decode(encoded, ranks), expected)


def test_splits_letters_and_digits_like_tiktoken_across_unicode_versions(
    spark, ranks, expected_ids
):
    code_points = [
        *range(0x500, 0xD00),
        *range(0x11DD0, 0x11DF0),
        *range(0x323A0, 0x323C0),
    ]
    rows = [
        (code_point, f"it{chr(code_point)}'s 1{chr(code_point)}'t")
        for code_point in code_points
    ]
    expected = [(doc_id, expected_ids(text)) for doc_id, text in rows]
    assert_same_rows(bpe.encode(make_corpus(spark, rows), ranks), expected)


def test_handles_empty_texts_and_empty_corpus(spark, ranks, no_documents):
    decoded = bpe.decode(
        bpe.encode(make_corpus(spark, [(1, None), (2, "")]), ranks), ranks
    )
    assert_same_rows(decoded, [(1, [], b""), (2, [], b"")])
    assert bpe.decode(bpe.encode(no_documents, ranks), ranks).isEmpty()


def test_unknown_ids_decode_to_null(spark, ranks):
    rows = [
        ([ranks[b"a"], ranks[b"b"]],),
        (None,),
        ([-1],),
        ([ranks[b"a"], 10**6],),
        ([None],),
    ]
    decoded = bpe.decode(make_df(spark, "ids array<int>", rows).coalesce(1), ranks)
    assert collect_rows(decoded.select("decoded")) == [(b"ab",), *[(None,)] * 4]


def test_round_trip_digests_match_token_ids_and_text(
    spark, generated_tables, generated_documents, expected_ids
):
    expected = []
    for doc in generated_documents:
        ids = expected_ids(doc["text"])
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, ids)), doc["text"])
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, generated_tables), expected)
