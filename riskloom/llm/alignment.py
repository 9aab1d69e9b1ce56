"""Longest common subsequence (LCS) of two arrays in linear space (Hirschberg 1975)."""

import numpy as np


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the ascending indices in ``left`` of a longest common subsequence with ``right``."""
    common_values = set(left.tolist()).intersection(right.tolist())
    indices = np.flatnonzero([value in common_values for value in left.tolist()])
    return indices[
        _hirschberg_align(
            left[indices],
            right[np.flatnonzero([value in common_values for value in right.tolist()])],
            0,
        )
    ]


def _hirschberg_align(left: np.ndarray, right: np.ndarray, start: int) -> list[int]:
    """Match the common prefix and suffix, then recurse on the rest, halving ``left`` and splitting ``right`` optimally."""
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    end, middle_indices = start + len(left), []
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    if len(left) == 1:
        middle_indices = [start + prefix_len] if left[0] in right else []
    elif len(left) and len(right):
        mid = len(left) // 2
        split = np.argmax(
            _lengths(left[:mid], right) + _lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        middle_indices = _hirschberg_align(
            left[:mid], right[:split], start + prefix_len
        ) + _hirschberg_align(left[mid:], right[split:], start + prefix_len + mid)
    return [
        *range(start, start + prefix_len),
        *middle_indices,
        *range(end - suffix_len, end),
    ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_len] != right[:min_len])
    return int(mismatches[0]) if len(mismatches) else min_len


def _lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    dp_row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right == value))
        )
    return dp_row
