"""Classify text quality with kernel ridge regression on document-level statistics."""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, pmod, stddev_pop, xxhash64

from tallyline.llm.arrays import offsets_to_segment_ids, segment_sums
from tallyline.llm.calibration import Calibration, fit_isotonic
from tallyline.llm.labels import get_valid_labels
from tallyline.llm.tasks import (
    to_list_array,
    to_matrix,
    map_texts,
    sum_over_shards,
    text_column,
)
from tallyline.llm.tokens import (
    build_byte_table,
    hash_shingles,
    tokenize_whitespace,
    count_values_per_text,
    to_utf8_buffer,
)
from tallyline.session import materialize_as_table

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "line_ends",
    "short_words",
    "symbol_words",
    "echoed_words",
    "repeated_words",
    "word_concentration",
    "repeated_phrases",
)

_LETTER, _SPACE, _CAPITAL, _DIGIT, _MARK, _SYMBOL, _LINE_END = _KINDS = range(7)
_KIND_OF_BYTE = build_byte_table(
    {
        ascii_lowercase: _LETTER,
        " \t\v\f\r": _SPACE,
        ascii_uppercase: _CAPITAL,
        digits: _DIGIT,
        ".,;:?'\"()-": _MARK,
        "\n": _LINE_END,
    },
    other_ascii=_SYMBOL,
    beyond_ascii=_LETTER,
)

# Smooth ratios by padding their denominators, so that very short texts do not become outliers.
_EXTRA_WORDS, _EXTRA_BYTES = 4, 24
_FOLDS = 4
_BATCH_ROWS = 2048


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    num_features: int = 384,
    bandwidth: float = 4.0,
    reg_param: float = 0.05,
    share_rows: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's ``statistics``, ``raw`` ridge score and calibrated ``score`` in [0, 1].

    The ``STATISTICS`` are standardised across all rows. ``num_features`` random Fourier features
    approximate a Gaussian kernel with the given ``bandwidth`` (Rahimi and Recht, 2007). The normal
    equations are summed over shards of about ``share_rows`` labelled rows, and isotonic regression
    on out-of-fold scores calibrates the output to the probability of label 1. Texts are read once
    and never shuffled.

    A row's score depends only on its text. Null text is treated as empty, and duplicate rows and
    null keys are scored normally. Null and conflicting labels are ignored; if no labels remain,
    every score is 0.5. Empty input returns an empty result.
    """

    def compute_statistics(texts: pa.Array) -> list:
        matrix = text_statistics(texts)
        return [
            to_list_array(
                matrix.ravel(), np.arange(0, matrix.size + 1, len(STATISTICS))
            )
        ]

    texts = docs.select(col(key).alias("id"), text_column(text))
    stats_df = materialize_as_table(
        map_texts(texts, compute_statistics, "statistics array<float>")
    )
    # Assign duplicate texts to the same fold to prevent leakage across folds.
    fold = pmod(xxhash64("statistics"), _FOLDS)
    labelled = stats_df.join(get_valid_labels(labels, key, label), "id").withColumn(
        "fold", fold
    )
    examples = materialize_as_table(labelled)
    num_shards = math.ceil(examples.count() / share_rows)
    if num_shards:
        kernel = _sample_kernel(stats_df, num_features, bandwidth, seed)
        weights = _fit_ridge(examples, kernel, reg_param, num_shards)
        calibration = fit_isotonic(_with_scores(examples, kernel, weights))
        scored = _with_scores(
            stats_df.withColumn("fold", lit(_FOLDS)), kernel, weights, calibration
        )
    else:
        scored = stats_df.withColumns({"raw": lit(0.0), "score": lit(0.5)})
    return scored.select(col("id").alias(key), "statistics", "raw", "score")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute ``STATISTICS`` per text: logs of word count and length, square roots of the ratios."""
    data, byte_offsets = to_utf8_buffer(texts)
    kinds = np.frombuffer(data.translate(_KIND_OF_BYTE), np.uint8)
    special_idx = np.flatnonzero(kinds >= _CAPITAL)
    bin_ids = (
        offsets_to_segment_ids(np.searchsorted(special_idx, byte_offsets)) * len(_KINDS)
        + kinds[special_idx]
    )
    kind_counts = np.bincount(bin_ids, minlength=len(texts) * len(_KINDS)).reshape(
        len(texts), -1
    )

    words = tokenize_whitespace(texts)
    hashes, offsets = words.hashes(), words.offsets
    repeats_previous = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
    repeats_previous[offsets[offsets < len(hashes)]] = False
    _, term_counts, term_offsets = count_values_per_text(hashes, offsets)
    _, trigram_counts, trigram_offsets = count_values_per_text(
        *hash_shingles(hashes, offsets, 3)
    )

    num_bytes = np.diff(byte_offsets) + _EXTRA_BYTES
    num_words = np.diff(offsets) + _EXTRA_WORDS
    ratios = [
        *(kind_counts[:, kind] / num_bytes for kind in _KINDS[_CAPITAL:]),
        segment_sums(words.ends - words.starts <= 3, offsets) / num_words,
        segment_sums(kinds[words.starts] == _SYMBOL, offsets) / num_words,
        segment_sums(repeats_previous, offsets) / num_words,
        segment_sums(term_counts - 1, term_offsets) / num_words,
        segment_sums(term_counts * (term_counts - 1), term_offsets) / num_words**2,
        segment_sums(trigram_counts - 1, trigram_offsets) / num_words,
    ]
    columns = [np.log(num_words), np.log(num_bytes / num_words), *np.sqrt(ratios)]
    return np.column_stack(columns).astype(np.float32)


class FourierKernel(NamedTuple):
    """Random features whose inner products approximate a Gaussian kernel plus a constant."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, widths: np.ndarray, num_features: int, seed: int
    ) -> FourierKernel:
        """Sample random features for a kernel with per-dimension standard deviations ``widths``."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(widths), num_features)) / widths[:, None]
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, points: np.ndarray) -> np.ndarray:
        """Return one feature row per point, with the intercept in the last column."""
        cosines = np.cos((points - self.centre) @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * math.sqrt(2 / len(self.phases)), np.ones(len(points))]
        )


def _sample_kernel(
    stats_df: DataFrame, num_features: int, bandwidth: float, seed: int
) -> FourierKernel:
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    moments = stats_df.agg(
        array(*map(avg, columns)), array(*map(stddev_pop, columns))
    ).first()
    # Round away floating-point differences caused by Spark's nondeterministic aggregation order.
    mean, std = np.round(moments, 6)
    return FourierKernel.draw(
        mean, bandwidth * np.where(std > 0, std, 1), num_features, seed
    )


def _fit_ridge(
    examples: DataFrame, kernel: FourierKernel, reg_param: float, num_shards: int
) -> np.ndarray:
    """Fit one weight row per held-out fold, plus a last row on all data. Targets are -1 and 1."""
    dim = len(kernel.phases) + 1

    def build_normal_equations(shard: pa.Table) -> np.ndarray:
        sums = np.zeros((_FOLDS, dim, dim + 1))
        for batch in shard.sort_by("id").to_batches(_BATCH_ROWS):
            targets = 2 * batch["label"].to_numpy() - 1
            augmented = np.column_stack(
                [kernel(to_matrix(batch["statistics"])), targets]
            )
            for fold in range(_FOLDS):
                fold_rows = augmented[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :dim].T @ fold_rows
        return sums

    sharded = examples.withColumn("share", pmod(xxhash64("id"), num_shards))
    fold_sums = sum_over_shards(sharded, num_shards, build_normal_equations).reshape(
        _FOLDS, dim, dim + 1
    )
    systems = fold_sums.sum(axis=0) - np.concatenate(
        [fold_sums, np.zeros_like(fold_sums[:1])]
    )
    regularised = systems[..., :dim] + reg_param * np.eye(dim)
    return np.linalg.solve(regularised, systems[..., dim:])[..., 0]


def _with_scores(
    df: DataFrame,
    kernel: FourierKernel,
    weights: np.ndarray,
    calibration: Calibration | None = None,
) -> DataFrame:
    """Add ``raw`` and calibrated ``score`` columns, using the weights for each row's ``fold``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in pa.table(input_batch).to_batches(_BATCH_ROWS):
                features = kernel(to_matrix(batch["statistics"]))
                raw = np.vecdot(features, weights[batch["fold"].to_numpy()]).round(9)
                calibrated = calibration(raw) if calibration else raw
                yield batch.append_column("raw", raw).append_column("score", calibrated)

    return df.mapInArrow(
        score_batches, f"{df.schema.toDDL()}, raw double, score double"
    )
