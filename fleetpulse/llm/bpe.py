"""Byte-level BPE tokenization using a global shuffle of distinct words.

1. Explode texts into pre-tokens ("words") and their positions. Each block of documents is
   dictionary-encoded: every distinct word is stored once, and each position references its word.
2. Hash-partition the words, so BPE merges run only once per distinct word in the corpus.
3. Join the token ids back to their block and reassemble them in position order.

A word is shuffled once per block regardless of its frequency, so there are no hot keys. All words
for a (block, partition) pair are packed into one compressed row; one row per occurrence would
shuffle several times the size of the corpus. Blocks are materialized before step 2 so that retried
tasks see the same blocks.
"""

import base64
import sys
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import count
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, StructField, StructType

from fleetpulse.llm.batches import (
    concatenate_by_text,
    lengths_to_offsets,
    chunk_batches,
    chunk_ranges_by_size,
    to_python_strings,
)
from fleetpulse.operators.skew import shuffle_partitions
from fleetpulse.sources.scratch import materialize

# Pre-tokenization regex used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 12 << 20

_DECODE_BATCH_TOKENS = 1 << 20

# Zstandard levels: words are repetitive enough to justify a higher level; numbers mostly are not.
_WORDS_LEVEL, _NUMBERS_LEVEL = 13, 1

# This byte never occurs in UTF-8.
_SEPARATOR = b"\xff"

# No version of Unicode will assign this code point.
_UNASSIGNED_PLACEHOLDER = "\uffff"

# Each block has one layout row, plus one row of words per partition.
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.string(),
        "doc_ids": pa.list_(pa.int64()),
        "word_counts": pa.binary(),
        "positions": pa.binary(),
        "word_partitions": pa.binary(),
        "partition": pa.int32(),
        "words": pa.binary(),
    }
)
_BLOCK_SCHEMA = (
    "block string, doc_ids array<bigint>, word_counts binary, positions binary, "
    "word_partitions binary, partition int, words binary"
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Load the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also the token ids."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def encode(
    docs_df: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
    *,
    and_decode: bool = False,
) -> DataFrame:
    """Tokenize ``text`` without special tokens, returning ``doc_id`` and ``ids`` for every row.

    Null and empty texts produce no token ids. Rows are identified by their position in a block, so
    rows with a null or duplicate ``doc_id`` are preserved. A text larger than ``block_bytes`` gets
    its own block. Other columns are ignored. Each task caches the distinct words of one shuffle
    partition. ``and_decode`` also applies ``decode`` in the same Python worker, for validating
    the ids.
    """
    spark = docs_df.sparkSession
    partitions = shuffle_partitions(spark)
    split = partial(_pretokenize, pattern=pattern, unassigned=_unassigned_in_tiktoken())
    build_blocks = partial(
        _partition_words, split=split, partitions=partitions, block_bytes=block_bytes
    )
    blocks_df = materialize(
        docs_df.select("doc_id", "text").mapInArrow(build_blocks, _BLOCK_SCHEMA)
    )
    id_type = np.min_scalar_type(max(ranks.values()))
    encoded_words_df = (
        blocks_df.filter("partition IS NOT NULL")
        .select("block", "partition", "words")
        .repartitionById(partitions, col("partition"))
        .mapInArrow(
            partial(
                _apply_bpe_merges,
                ranks=spark.sparkContext.broadcast(ranks),
                id_type=id_type,
            ),
            "block string, partition int, id_counts binary, ids binary",
        )
    )
    layouts_df = blocks_df.filter("partition IS NULL").drop("partition", "words")
    cogrouped = layouts_df.groupBy("block").cogroup(encoded_words_df.groupBy("block"))
    tokens = _broadcast_token_bytes(spark, ranks) if and_decode else None

    def reassemble_block(layout: pa.Table, encoded_words: pa.Table) -> pa.Table:
        encoded = [_reassemble(layout, encoded_words, id_type)]
        return pa.Table.from_batches(
            _decode_batches(encoded, tokens) if tokens else encoded
        )

    schema = "doc_id bigint, ids array<int>"
    return cogrouped.applyInArrow(
        reassemble_block, f"{schema}, decoded binary" if tokens else schema
    )


def decode(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode ``ids`` to bytes, adding or replacing the ``decoded`` column.

    The id-to-bytes lookup table is only vocabulary-sized, so it is broadcast and applied within
    each task, which preserves token order without a shuffle. The result is null if ``ids`` is null
    or contains a null or unknown id.
    """
    df = encoded_df.drop("decoded")
    return df.mapInArrow(
        partial(
            _decode_batches,
            tokens=_broadcast_token_bytes(encoded_df.sparkSession, ranks),
        ),
        StructType([*df.schema.fields, StructField("decoded", BinaryType())]),
    )


def _broadcast_token_bytes(spark: SparkSession, ranks: dict[bytes, int]) -> Broadcast:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return spark.sparkContext.broadcast(
        [tokens_by_id.get(i) for i in range(max(tokens_by_id) + 1)]
    )


@cache
def _unassigned_in_tiktoken() -> str:
    """Return characters assigned in ``regex`` but not in tiktoken's older Unicode version."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoder = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return bytes(encoder.encode_ordinary(regex.sub(r"\p{Cn}+", "", all_chars))).decode()


def _pretokenize(texts: pa.Array, pattern: str, unassigned: str) -> Iterator[list[str]]:
    """Split each text into words, treating ``unassigned`` characters as non-alphanumeric."""
    word_regex = regex.compile(pattern)
    mask_table = dict.fromkeys(map(ord, unassigned), _UNASSIGNED_PLACEHOLDER)
    has_unassigned = pc.match_substring_regex(
        texts, f"[{unassigned}{_UNASSIGNED_PLACEHOLDER}]"
    ).to_pylist()
    for text, needs_masking in zip(to_python_strings(texts), has_unassigned):
        if needs_masking:
            yield [
                text[slice(*match.span())]
                for match in word_regex.finditer(text.translate(mask_table))
            ]
        else:
            yield word_regex.findall(text)


def _partition_words(
    batches: Iterator[pa.RecordBatch],
    split: Callable[[pa.Array], Iterator[list[str]]],
    partitions: int,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, block_bytes):
        word_to_code = defaultdict(count().__next__)
        doc_codes = [
            np.fromiter(map(word_to_code.__getitem__, words), np.int32)
            for words in split(chunk["text"])
        ]
        flat_codes = np.concatenate(doc_codes)

        # Give frequent words small codes, which compress well. Words that occur once sort last, in
        # position order, so their codes can be inferred and are stored as 0.
        frequencies = np.bincount(flat_codes)
        frequency_order = np.argsort(-frequencies, kind="stable")
        ranked_codes = (_invert_permutation(frequency_order) + 1) * (frequencies > 1)
        words = np.array([word.encode() for word in word_to_code], object)[
            frequency_order
        ]
        word_partitions = (
            np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64) % partitions
        )
        block_id = uuid4().hex
        rows = [
            {
                "block": block_id,
                "doc_ids": chunk["doc_id"].to_pylist(),
                "word_counts": _pack([len(codes) for codes in doc_codes]),
                "positions": _pack(ranked_codes[flat_codes]),
                "word_partitions": _pack(word_partitions),
            }
        ]
        partition_order = np.argsort(word_partitions, kind="stable")
        partition_ids, starts = np.unique(
            word_partitions[partition_order], return_index=True
        )
        for partition_id, partition_words in zip(
            partition_ids.tolist(), np.split(words[partition_order], starts[1:])
        ):
            packed = zstandard.compress(_SEPARATOR.join(partition_words), _WORDS_LEVEL)
            rows.append({"block": block_id, "partition": partition_id, "words": packed})
        yield pa.RecordBatch.from_pylist(rows, _BLOCK_ARROW_SCHEMA)


def _apply_bpe_merges(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    word_encoder = tiktoken.Encoding(
        "words", pat_str=r"(?s).+", mergeable_ranks=ranks.value, special_tokens={}
    )

    @cache
    def encode_word(word: bytes) -> bytes:
        return array(
            id_type.char, word_encoder.encode_ordinary(word.decode())
        ).tobytes()

    for batch in batches:
        id_counts, ids = [], []
        for packed in batch["words"]:
            encoded = list(
                map(encode_word, zstandard.decompress(packed.as_py()).split(_SEPARATOR))
            )
            id_counts.append(
                _pack(np.fromiter(map(len, encoded), np.int64) // id_type.itemsize)
            )
            ids.append(zstandard.compress(b"".join(encoded), _WORDS_LEVEL))
        yield pa.record_batch(
            [batch["block"], batch["partition"], pa.array(id_counts), pa.array(ids)],
            ["block", "partition", "id_counts", "ids"],
        )


def _reassemble(
    layouts: pa.Table, encoded_words: pa.Table, id_type: np.dtype
) -> pa.RecordBatch:
    (layout,) = layouts.to_pylist()
    columns = encoded_words.sort_by("partition").to_pydict()
    id_counts = np.concatenate(
        [np.empty(0, np.int32), *map(_unpack, columns["id_counts"])]
    )
    ids = np.frombuffer(
        b"".join(map(zstandard.decompress, columns["ids"])), id_type
    ).astype(np.int32)
    shuffled_ids = pa.ListArray.from_arrays(lengths_to_offsets(id_counts), ids)
    ids_by_word = shuffled_ids.take(
        _invert_permutation(
            np.argsort(_unpack(layout["word_partitions"]), kind="stable")
        )
    )
    codes = _unpack(layout["positions"])
    singletons = np.flatnonzero(codes == 0)
    codes[singletons] = (
        np.arange(len(ids_by_word) - len(singletons), len(ids_by_word)) + 1
    )
    ids_by_doc = concatenate_by_text(
        ids_by_word, codes - 1, lengths_to_offsets(_unpack(layout["word_counts"]))
    )
    return pa.record_batch(
        {"doc_id": pa.array(layout["doc_ids"], pa.int64()), "ids": ids_by_doc}
    )


def _decode_batches(
    batches: Iterable[pa.RecordBatch], tokens: Broadcast
) -> Iterator[pa.RecordBatch]:
    lookup = pa.array([*tokens.value, None], pa.binary())
    unknown_id = len(lookup) - 1
    for batch in batches:
        lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        for start, end in chunk_ranges_by_size(lengths, _DECODE_BATCH_TOKENS):
            chunk = batch.slice(start, end - start)
            ids = chunk["ids"].flatten().fill_null(unknown_id).to_numpy()
            token_bytes = lookup.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
            tokens_by_doc = pa.ListArray.from_arrays(
                lengths_to_offsets(lengths[start:end]),
                token_bytes,
                mask=chunk["ids"].is_null(),
            )
            yield chunk.append_column(
                "decoded", pc.binary_join(tokens_by_doc, pa.scalar(b""))
            )


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.int32)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _pack(values: np.ndarray | list[int]) -> bytes:
    """Compress integers as one byte each, followed by the byte planes of values >= 255."""
    values = np.asarray(values, "<i4")
    byte_planes = values[values >= 255].view(np.uint8).reshape(-1, 4).T
    payload = np.minimum(values, 255).astype(np.uint8).tobytes() + byte_planes.tobytes()
    return len(values).to_bytes(4) + zstandard.compress(payload, _NUMBERS_LEVEL)


def _unpack(packed: bytes) -> np.ndarray:
    payload = np.frombuffer(zstandard.decompress(packed[4:]), np.uint8)
    clamped, byte_planes = np.split(payload, [int.from_bytes(packed[:4])])
    values = clamped.astype(np.int32)
    values[clamped == 255] = np.frombuffer(
        byte_planes.reshape(4, -1).T.tobytes(), "<i4"
    )
    return values
