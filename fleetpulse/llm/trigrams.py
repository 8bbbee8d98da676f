"""Naive Bayes over hashed character trigrams for language identification."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    lower,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from fleetpulse.llm.batches import chunk_batches, split_words, to_python_strings
from fleetpulse.llm.expressions import null_to_empty

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 5000

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)

# Smoothing weight: the expected fraction of foreign trigrams, from names, codes and quotations.
_FOREIGN_SHARE = 0.02

# Each letter appears in three trigrams, so log likelihoods are scaled to avoid triple counting.
_OVERLAP = 3


@dataclass(frozen=True)
class TrigramModel:
    """Log probabilities of trigram buckets, with one row per language.

    The first language is "und", which has a uniform distribution and serves as the fallback for
    languages the model was not trained on.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def language_code(tag: Column | str) -> Column:
    """Return the lowercase primary subtag ("en" for "en-GB"), or null if invalid or "und"."""
    code = regexp_extract(lower(null_to_empty(tag)), r"^\s*([a-z]{2,3})(?:[-_\s]|$)", 1)
    return when(~code.isin("", UNDETERMINED), code)


def fit_trigrams(
    docs: DataFrame,
    label_col: Column | str = "lang",
    sample_documents: int = SAMPLE_DOCUMENTS,
    min_documents: int = 3,
) -> TrigramModel:
    """Fit a model covering every language with at least ``min_documents`` labelled rows.

    Up to roughly ``sample_documents`` texts per language are sampled by text hash. Declared
    languages can be used as labels, since the model tolerates some label noise.
    """
    labelled_df = docs.select(
        language_code(label_col).alias("language"), "text"
    ).dropna(subset="language")
    doc_counts_df = (
        labelled_df.groupBy("language").count().filter(col("count") >= min_documents)
    )
    doc_counts = dict(sorted(doc_counts_df.collect()))
    counts = np.zeros((len(doc_counts) + 1, _NUM_BUCKETS))
    if doc_counts:
        language_index = array_position(lit(list(doc_counts)), col("language")).cast(
            "int"
        )
        doc_count = get(lit(list(doc_counts.values())), language_index - 1)
        sample_df = labelled_df.filter(
            pmod(xxhash64("text"), doc_count) < sample_documents
        )
        counts_table = (
            sample_df.select(language_index.alias("language"), "text")
            .mapInArrow(_count_trigrams, "language int, bucket int, uses double")
            .groupBy("language", "bucket")
            .agg(F.sum("uses"))
            .toArrow()
        )
        languages, buckets, bucket_counts = (
            column.to_numpy() for column in counts_table.columns
        )
        counts[languages, buckets] = bucket_counts
    counts[0] = 1
    probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _FOREIGN_SHARE) * probabilities + _FOREIGN_SHARE / _NUM_BUCKETS
    return TrigramModel(
        (UNDETERMINED, *doc_counts), np.log(smoothed).astype(np.float32)
    )


def log_likelihoods(
    texts: pa.Array, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log likelihood per language, and its letter count."""
    vocabulary, codes, offsets = split_words(texts)
    buckets, word_indices = _hash_trigrams(vocabulary)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))

    def sum_by_text(trigram_weights: np.ndarray | None) -> np.ndarray:
        word_sums = np.bincount(word_indices, trigram_weights, len(vocabulary))
        return np.bincount(text_indices, word_sums[codes], len(texts))

    sums = np.column_stack(
        [sum_by_text(log_probs[buckets]) for log_probs in log_probabilities]
    )
    return sums / _OVERLAP, sum_by_text(None).astype(np.int64)


def _hash_trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and word index of the trigram centred on each letter."""
    joined = "\n".join(["", *to_python_strings(words), ""]).lower()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    letters = code_points * is_letter
    positions = np.flatnonzero(is_letter)
    hashes = np.zeros(len(positions), np.uint32)
    for offset in (-1, 0, 1):
        hashes = (hashes + letters[positions + offset]) * _MULTIPLIER
    return (
        hashes >> (32 - _BUCKET_BITS),
        np.cumsum(code_points == ord("\n"))[positions] - 1,
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {}
    for chunk in chunk_batches(batches):
        languages = chunk["language"].to_numpy()
        for language in np.unique(languages).tolist():
            vocabulary, codes, _ = split_words(
                chunk["text"].filter(languages == language)
            )
            buckets, word_indices = _hash_trigrams(vocabulary)
            bucket_counts = np.bincount(
                buckets, np.bincount(codes)[word_indices], _NUM_BUCKETS
            )
            counts[language] = counts.get(language, 0.0) + bucket_counts
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "language": np.full_like(nonzero, language),
                "bucket": nonzero,
                "uses": bucket_counts[nonzero],
            }
        )
