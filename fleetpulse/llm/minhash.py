"""Word n-gram sets and MinHash LSH banding (Broder, 1997; Indyk and Motwani, 1998)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetpulse.llm.batches import (
    lengths_to_offsets,
    chunk_ranges_by_size,
    expand_spans,
    split_words,
    to_python_strings,
)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# N-grams per chunk, sized to stay in the CPU cache while all hash functions are applied.
_CACHED_GRAMS = 1 << 16


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 256
    ) -> "Banding":
        """Choose the longest (most selective) bands that achieve ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity become a candidate pair."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(self, gram_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set, with a 64-bit hash for each band."""
        hash_seeds = range(self.bands * self.rows)
        multipliers = np.array(
            [xxhash.xxh32_intdigest(b"", i) | 1 for i in hash_seeds], np.uint32
        )
        sizes = np.array([len(gram_set) for gram_set in gram_sets])
        signatures = np.empty((len(multipliers), len(gram_sets)), np.uint32)
        for start, end in chunk_ranges_by_size(sizes, _CACHED_GRAMS):
            grams = (np.concatenate(gram_sets[start:end]) >> np.uint64(32)).astype(
                np.uint32
            )
            set_offsets = lengths_to_offsets(sizes[start:end])[:-1]
            for min_hashes, multiplier in zip(signatures, multipliers):
                np.minimum.reduceat(
                    grams * multiplier, set_offsets, out=min_hashes[start:end]
                )
        hashes = np.arange(self.bands, dtype=np.uint64)[:, None] << np.uint64(32)
        for row in signatures.reshape(self.rows, self.bands, -1):
            hashes = _mix_hashes(hashes + row)
        return hashes.T.view(np.int64)


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lower-cased word n-grams.

    A text with fewer than ``n`` words, even an empty one, yields a single n-gram of all its words.
    """
    vocabulary, word_ids, offsets = split_words(texts)
    word_hashes = map(
        xxhash.xxh3_64_intdigest,
        map(str.encode, to_python_strings(pc.utf8_lower(vocabulary))),
    )
    lengths = np.diff(offsets)

    # Pad each text with n zeros so that short texts still yield a full n-gram.
    starts = offsets[:-1] + n * np.arange(len(lengths))
    padded_hashes = np.zeros(offsets[-1] + n * len(lengths), np.uint64)
    padded_hashes[expand_spans(starts, lengths)] = np.fromiter(word_hashes, np.uint64)[
        word_ids
    ]
    grams = np.zeros(len(padded_hashes) - n + 1, np.uint64)
    for position in range(n):
        grams = _mix_hashes(grams + padded_hashes[position : position + len(grams)])
    ends = starts + np.maximum(lengths - n + 1, 1)
    return [
        _distinct(grams[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values *= _MULTIPLIER
    values ^= values >> np.uint64(32)
    return values
