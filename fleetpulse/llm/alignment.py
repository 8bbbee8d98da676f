"""Longest common subsequence (LCS) of two lists of lines in linear space (Hirschberg, 1975)."""

from collections.abc import Hashable, Sequence

import numpy as np


def longest_common_subsequence(
    source: Sequence[Hashable], target: Sequence[Hashable]
) -> list[int]:
    """Return the indices in ``source`` of a longest common subsequence with ``target``."""
    codes = {item: code for code, item in enumerate(set(source) & set(target))}
    source_indices = [i for i, item in enumerate(source) if item in codes]
    left = np.array([codes[source[i]] for i in source_indices], np.int32)
    right = np.array([codes[item] for item in target if item in codes], np.int32)
    return [source_indices[i] for i in _align(left, right, 0)]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    end = offset + len(left)
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    start = offset + prefix_len
    if len(left) < 2 or not len(right):
        inner_matches = [start] if len(left) and left[0] in right else []
    else:
        mid = len(left) // 2
        scores = (
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        split_index = int(scores.argmax())
        inner_matches = _align(left[:mid], right[:split_index], start)
        inner_matches += _align(left[mid:], right[split_index:], start + mid)
    return [*range(offset, start), *inner_matches, *range(end - suffix_len, end)]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_len] != right[:min_len])
    return int(mismatches[0]) if len(mismatches) else min_len


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return row
