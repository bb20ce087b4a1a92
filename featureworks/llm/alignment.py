"""Longest common subsequence (LCS) in linear memory (Hirschberg, 1975)."""

from collections.abc import Sequence

import numpy as np


def longest_common_subsequence(
    source: Sequence[int], target: Sequence[int]
) -> list[int]:
    """Return the indices in ``source`` of a longest common subsequence with ``target``."""
    shared = set(source) & set(target)
    indices = [i for i, item in enumerate(source) if item in shared]
    left = [source[i] for i in indices]
    right = [item for item in target if item in shared]
    return (
        indices
        if left == right
        else [indices[i] for i in _align(np.array(left), np.array(right))]
    )


def _align(source: np.ndarray, target: np.ndarray) -> list[int]:
    if np.array_equal(source, target):
        return list(range(len(source)))
    if len(source) <= 1 or not len(target):
        return np.flatnonzero(np.isin(source, target)).tolist()
    mid = len(source) // 2
    split = np.argmax(
        _lcs_lengths(source[:mid], target)
        + _lcs_lengths(source[mid:][::-1], target[::-1])[::-1]
    )
    return _align(source[:mid], target[:split]) + [
        mid + i for i in _align(source[mid:], target[split:])
    ]


def _lcs_lengths(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``source`` and each prefix of ``target``."""
    row = np.zeros(len(target) + 1, np.int32)
    for item in source:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (target == item))
        )
    return row
