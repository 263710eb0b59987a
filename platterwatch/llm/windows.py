"""Run detection and sliding-window hashes and minima over NumPy arrays, in O(log width) passes."""

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np

_GOLDEN_RATIO = 0x9E3779B97F4A7C15

# One odd multiplier for each doubling of the window width.
_SQUARINGS = accumulate(
    range(64), lambda x, _: (x * x + 2) % 2**64, initial=_GOLDEN_RATIO
)
_HASH_MULTIPLIERS = list(map(np.uint64, _SQUARINGS))


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from size 1 to ``width`` by repeated doubling."""
    current_width = 1
    while current_width < width:
        yield (shift := min(current_width, width - current_width))
        current_width += shift


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window; empty if there are under ``width`` values."""
    hashes = values.astype(np.uint64, copy=False)
    multipliers = iter(_HASH_MULTIPLIERS)
    for shift in _doubling_shifts(width):
        hashes = hashes[:-shift] * next(multipliers) + hashes[shift:]
    return (hashes * next(multipliers)).view(np.int64)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window; empty if there are under ``width`` values."""
    for shift in _doubling_shifts(width):
        values = np.minimum(values[:-shift], values[shift:])
    return values


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous one. The first is always True."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive (start, end) ranges, each below ``limit`` excluding its last item."""
    starts = np.flatnonzero(changes((np.cumsum(sizes) - sizes) // limit))
    return pairwise([*starts.tolist(), len(sizes)])
