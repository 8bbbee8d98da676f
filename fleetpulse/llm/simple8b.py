"""Simple-8b word-aligned encoding of token IDs (Anh and Moffat, 2010), vectorised with NumPy.

The top 4 bits of a 64-bit word select the number and width of the codes in its 60-bit payload. Each
code is the token ID plus one. Code 0 is an escape: the ID is too wide to pack efficiently and is
read from a separate list. Words never span block boundaries, so decoding can start at any block.
"""

from typing import NamedTuple

import numpy as np

# Codes per word for each selector. A code has 60 // count bits.
SELECTOR_COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
BLOCK_IDS = 1024

# IDs at or above this value are escaped, so that at least three codes fit in a word.
MIN_ESCAPED_ID = (1 << 20) - 1

_PAYLOAD_BITS = 60


class PackedIds(NamedTuple):
    """Encoded token IDs. Each row of ``blocks`` holds a block's ID, word and escape offsets."""

    words: np.ndarray
    escapes: np.ndarray
    blocks: np.ndarray


def pack(token_ids: np.ndarray) -> PackedIds:
    """Encode unsigned 32-bit IDs, greedily packing as many as possible into each word."""
    escape_indices = np.flatnonzero(token_ids >= MIN_ESCAPED_ID)
    codes = token_ids.astype(np.uint32) + np.uint32(1)
    codes[escape_indices] = 0

    capacities = _word_capacities(codes)
    block_starts = np.arange(0, len(codes), BLOCK_IDS)
    word_starts = _word_starts(capacities, block_starts)
    counts = capacities[word_starts]
    words = np.zeros(len(word_starts), "<u8")
    for count in np.flatnonzero(np.bincount(counts)).tolist():
        mask = counts == count
        starts = word_starts[mask]
        packed = np.full(
            len(starts), SELECTOR_COUNTS.index(count) << _PAYLOAD_BITS, np.uint64
        )
        for slot in range(count):
            packed |= codes[starts + slot].astype(np.uint64) << np.uint64(
                slot * _bit_width(count)
            )
        words[mask] = packed
    offsets = [
        block_starts,
        word_starts.searchsorted(block_starts),
        escape_indices.searchsorted(block_starts),
    ]
    return PackedIds(
        words,
        token_ids[escape_indices].astype("<u4"),
        np.column_stack(offsets).astype("<i8"),
    )


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode token IDs from the words and escapes of consecutive blocks."""
    counts = np.array(SELECTOR_COUNTS)[
        (words >> np.uint64(_PAYLOAD_BITS)).astype(np.intp)
    ]
    word_starts = np.cumsum(counts) - counts
    codes = np.zeros(counts.sum(), "<u4")
    for count in np.flatnonzero(np.bincount(counts)).tolist():
        mask = counts == count
        packed = words[mask]
        starts = word_starts[mask]
        width = _bit_width(count)
        for slot in range(count):
            codes[starts + slot] = (packed >> np.uint64(slot * width)) & np.uint64(
                (1 << width) - 1
            )
    is_escaped = codes == 0
    codes -= np.uint32(1)
    codes[is_escaped] = escapes
    return codes


def _bit_width(count: int) -> int:
    return _PAYLOAD_BITS // count


def _word_capacities(codes: np.ndarray) -> np.ndarray:
    """Return how many codes fit in a word starting at each position, within the same block."""
    sentinel_width = np.iinfo(np.uint8).max
    widths = np.frexp(codes.astype(np.float32))[1].astype(np.uint8)
    blocks = np.pad(
        widths, (0, -len(widths) % BLOCK_IDS), constant_values=sentinel_width
    )
    lookahead = np.pad(
        blocks.reshape(-1, BLOCK_IDS),
        ((0, 0), (0, SELECTOR_COUNTS[0])),
        constant_values=sentinel_width,
    )
    max_widths = lookahead[:, :BLOCK_IDS].copy()
    capacities = np.ones_like(max_widths)
    for count in range(2, SELECTOR_COUNTS[0] + 1):
        np.maximum(
            max_widths, lookahead[:, count - 1 : count - 1 + BLOCK_IDS], out=max_widths
        )
        if count in SELECTOR_COUNTS:
            fits = max_widths <= _bit_width(count)
            if not fits.any():
                break
            np.maximum(capacities, fits * np.uint8(count), out=capacities)
    return capacities.ravel()[: len(codes)]


def _word_starts(capacities: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Return the index of each word's first code, vectorised across blocks."""
    is_start = np.zeros(len(capacities), bool)
    positions = block_starts
    while len(positions):
        is_start[positions] = True
        positions = positions + capacities[positions]
        positions = positions[
            (positions % BLOCK_IDS != 0) & (positions < len(capacities))
        ]
    return np.flatnonzero(is_start)
