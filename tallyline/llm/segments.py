"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class _Segment(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int  # Index of the nearest preceding segment with a smaller total_before, or -1.


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, exclusive end and sum of each maximal-scoring segment.

    These are the highest-scoring segment and, recursively, those to its left and right.
    """
    prefix_sums = np.cumulative_sum(scores, include_initial=True)
    positive_idx = np.flatnonzero(scores > 0)
    candidates = zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    )
    segments: list[_Segment] = []
    for i, total_before, total_after in candidates:
        start, prev_idx = i, len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx].total_before >= total_before:
                prev_idx = segments[prev_idx].lower
            if prev_idx < 0 or segments[prev_idx].total_after >= total_after:
                break
            previous = segments[prev_idx]
            del segments[prev_idx:]
            start = previous.start
            total_before = previous.total_before
            prev_idx = previous.lower
        segments.append(_Segment(start, i + 1, total_before, total_after, prev_idx))
    return [
        (seg.start, seg.end, seg.total_after - seg.total_before) for seg in segments
    ]
