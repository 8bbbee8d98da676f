"""Tests for multiset fingerprints: parity with a Python reference and algebraic properties."""

import hashlib
import re
import struct
from itertools import product

import pytest
import xxhash
from pyspark.sql.functions import col, concat_ws

from fleetpulse.llm.expressions import WHITESPACE
from fleetpulse.llm.fingerprints import (
    apply_edits,
    delete,
    fingerprint,
    from_hex,
    add_paragraphs,
    fingerprint_similarity,
    to_hex,
    with_fingerprints,
)
from tests.building import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import (
    make_corpus,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def reference_fingerprint(text: str | None) -> str:
    hash_sums, sign_sums = [0] * 12, [0] * 128
    for paragraph in filter(
        None, (line.strip(WHITESPACE) for line in (text or "").split("\n"))
    ):
        digest_words = struct.unpack(
            ">12I", hashlib.sha384(paragraph.encode()).digest()
        )
        hash_sums = [total + word for total, word in zip(hash_sums, digest_words)]
        for sentence in re.split(rb"(?<=[.!?]) +", paragraph.encode()):
            low_bits = xxhash.xxh64_intdigest(sentence, seed=42)
            bits = xxhash.xxh64_intdigest(sentence, seed=low_bits) << 64 | low_bits
            sign_sums = [
                total + 2 * (bits >> i & 1) - 1 for i, total in enumerate(sign_sums)
            ]
    return "".join(
        [
            *(f"{n % 2**32:08x}" for n in hash_sums),
            *(f"{n % 2**16:04x}" for n in sign_sums),
        ]
    )


def make_paragraphs(*seeds: int) -> str:
    return "\n".join(random_text(seed, 8) for seed in seeds)


def make_pairs_df(spark, rows):
    return make_df(spark, "a string, b string", rows)


def test_fingerprints_match_python_reference(spark, no_documents):
    rows = [*edge_case_rows(), (99, make_paragraphs(*range(3000)))]
    columns = ("doc_id", to_hex(fingerprint("text")))
    actual = with_clashing_columns(make_corpus(spark, rows)).select(*columns)
    assert_same_rows(
        actual, [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )
    assert no_documents.select(*columns).isEmpty()


def test_fingerprint_ignores_paragraph_order_but_not_multiplicity(spark):
    rows = [
        ("x\ny", " y\r\n\nx"),
        (None, "\n"),
        ("x\ny", "x\ny\ny"),
        ("x\nx", ""),
        ("x y", "y x"),
    ]
    actual = make_pairs_df(spark, rows).select(fingerprint("a") == fingerprint("b"))
    assert collect_rows(actual) == [(True,), (True,), (False,), (False,), (False,)]


def test_updates_stored_fingerprint_without_original_text(spark):
    pairs_df = make_pairs_df(
        spark,
        [(make_paragraphs(1, 2, 3), make_paragraphs(3, 4)), ("", "x"), ("x", None)],
    )
    combined = fingerprint(concat_ws("\n", "a", "b"))
    after_insert = add_paragraphs(from_hex(to_hex(fingerprint("a"))), "b")
    after_delete = delete(from_hex(to_hex(combined)), "b")
    assert set(
        collect_rows(
            pairs_df.select(after_insert == combined, after_delete == fingerprint("a"))
        )
    ) == {(True, True)}


def test_edit_at_any_offset_matches_recomputed_fingerprint(spark):
    texts = (None, "A. 😀\n\n b\nc d")
    replacements = (None, "x", "\ny\n")
    rows = list(
        product(texts, (None, *range(-1, 14)), (None, 1, 4, 2**40), replacements)
    )
    expected = []
    for row in rows:
        text, start = row[0] or "", max(row[1] or 0, 0)
        edited = text[:start] + (row[3] or "") + text[start + (row[2] or 0) :]
        expected.append((*row, edited, reference_fingerprint(edited)))
    edits = make_df(
        spark, "text string, start bigint, length bigint, replacement string", rows
    )
    actual = apply_edits(with_fingerprints(with_clashing_columns(edits)))
    hex_fingerprint = to_hex(col("edited_lanes"))
    assert_same_rows(
        actual.select(*edits.columns, "edited_text", hex_fingerprint), expected
    )


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    shifts = (0, 10, 20, 30, 40)
    rows = [
        (make_paragraphs(*range(40)), make_paragraphs(*range(shift, 40 + shift)))
        for shift in shifts
    ]
    actual = make_pairs_df(spark, [*rows, ("", None), ("", "x")]).select(
        fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    )
    *estimates, both_empty, one_empty = (value for (value,) in collect_rows(actual))
    assert estimates == pytest.approx([1 - shift / 40 for shift in shifts], abs=0.2)
    assert (estimates[0], both_empty, one_empty) == (1, 1, 0)
