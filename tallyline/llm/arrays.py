"""NumPy helpers for tasks. A list of lists is one flat array plus the offsets of its parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def minhash_multipliers(count: int) -> np.ndarray:
    """Fixed 32-bit factors. Each one permutes the 32-bit hashes, as MinHash needs."""
    return (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
            np.uint32
        )
        | 1
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where parts of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of its part."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(
    starts: np.ndarray | int, counts: np.ndarray, step: int = 1
) -> np.ndarray:
    """``counts`` numbers from each of ``starts`` on, one run after the other."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + np.arange(
        0, step * offsets[-1], step
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each part, as a double; 0 for an empty part."""
    sums = np.zeros(len(offsets) - 1)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=np.float64)
    return sums


def chunks(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence into slices that stay within ``budget``, or hold a single dearer element."""
    offsets, start = counts_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


class HashIndex:
    """Finds well-mixed 64-bit hashes in a fixed list, mostly by their leading bits alone."""

    def __init__(self, hashes: np.ndarray):
        order = np.argsort(hashes)
        self._positions = np.append(order, -1).astype(np.int32)
        self._sorted = np.append(hashes[order], ~np.uint64(0))
        bits = min(max(len(hashes).bit_length() + 3, 10), 22)
        self._shift = 64 - bits
        prefixes = np.arange(1 << bits, dtype=np.uint64) << self._shift
        self._first = np.searchsorted(self._sorted, prefixes).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each hash in the list, or -1."""
        at = self._first.take((hashes >> self._shift).view(np.int64)).astype(np.intp)
        further = np.flatnonzero(self._sorted.take(at) < hashes)
        at[further] = np.searchsorted(self._sorted, hashes[further])
        return np.where(self._sorted.take(at) == hashes, self._positions.take(at), -1)
