"""Longest common subsequence (LCS) of two hash sequences in linear memory (Hirschberg, 1975)."""

from collections.abc import Iterator, Sequence

import numpy as np


def lcs_indices(source: Sequence[int], target: Sequence[int]) -> list[int]:
    """Return the indices in ``source`` of one longest common subsequence with ``target``."""
    common = set(source) & set(target)
    positions = [position for position, item in enumerate(source) if item in common]
    left, right = (
        [item for item in items if item in common] for items in (source, target)
    )
    if left == right:
        return positions
    return [positions[index] for index in _align(np.array(left), np.array(right), 0)]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    min_len = min(len(left), len(right))
    prefix_len = int(np.append(left[:min_len] == right[:min_len], False).argmin())
    yield from range(offset, offset + prefix_len)
    left = left[prefix_len:]
    right = right[prefix_len:]
    offset = offset + prefix_len
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        split = int(
            (
                _lcs_lengths(left[:mid], right)
                + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
            ).argmax()
        )
        yield from _align(left[:mid], right[:split], offset)
        yield from _align(left[mid:], right[split:], offset + mid)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == item))
        )
    return lengths
