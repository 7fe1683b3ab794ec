"""Probability calibration of raw scores using isotonic regression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import atan, floor

_SCORE_BINS = 4096
_TIE_BREAK = 0.002


class Calibration(NamedTuple):
    """A non-decreasing calibration curve through the points (``scores``, ``probabilities``)."""

    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. A small slope preserves ranking in flat regions."""
        fitted = np.interp(raw, self.scores, self.probabilities)
        return (1 - _TIE_BREAK) * fitted + _TIE_BREAK * (0.5 + np.arctan(raw) / np.pi)


def fit_isotonic(scored_df: DataFrame) -> Calibration:
    """Fit the probability of ``label`` 1 given ``raw`` with the pool adjacent violators algorithm.

    All rows are used. Spark first aggregates them into a fixed number of score bins to bound the
    data collected to the driver. Empty input gives a constant curve at 0.5.
    """
    score_bin = floor(atan("raw") / np.pi * _SCORE_BINS).alias("level")
    bins_df = scored_df.groupBy(score_bin).agg(
        F.min("raw"), F.max("raw"), F.sum("label"), F.count("*")
    )
    pools = []
    for _, low, high, positives, count in sorted(bins_df.collect()):
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((low, high, positives, count))
    points = {
        edge: positives / count for *edges, positives, count in pools for edge in edges
    } or {0.0: 0.5}
    return Calibration(np.array(list(points)), np.array(list(points.values())))
