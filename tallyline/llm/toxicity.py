"""Toxic passage detection using high-scoring segments of per-word log-odds.

One abusive paragraph barely affects a long page's average score, but it forms a high-scoring
segment. In clean text, segment scores follow an extreme value distribution (Karlin and Altschul,
1990), which gives each segment a p-value adjusted for document length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyline.llm.arrays import (
    HashIndex,
    mix64,
    minhash_multipliers,
    offsets_to_segment_ids,
)
from tallyline.llm.calibration import fit_isotonic
from tallyline.llm.labels import get_valid_labels
from tallyline.llm.segments import maximal_segments
from tallyline.llm.tasks import (
    to_list_array,
    to_matrix,
    map_slices,
    map_texts,
    text_column,
)
from tallyline.llm.tokens import (
    Tokens,
    tokenize_words,
    hash_shingles,
    count_values_per_text,
)
from tallyline.session import materialize_as_table

_FOLDS = 5
_STEM_BYTES = (3, 5, 7)
_BANDS = 8
_SEGMENTS_SCHEMA = (
    "words bigint, segments array<struct<start: int, end: int, log_odds: double>>"
)

# Minimum log-odds and likelihood-ratio statistic for a word or stem to be a toxicity marker.
_MIN_LOG_ODDS = 3.0
_MIN_DEVIANCE = 12.0
# A marker must also occur in toxic texts from this many folds, so no single text can create one.
_MIN_SUPPORT = 2
# Minimum penalty per non-marker word, so that distant markers form separate passages.
_MIN_PENALTY = 0.02


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    prior: float = 1.0,
    significance: float = 0.05,
    max_examples: int = 200_000,
    max_markers: int = 200_000,
) -> DataFrame:
    """Return each row's toxic ``passages``, combined ``evidence`` and a ``score`` from 0 to 1.

    Each passage has a ``start`` and exclusive ``end`` in code points, its ``log_odds``, and a
    ``p_value`` of at most ``significance``: the probability that a clean text of the same length
    has a segment scoring at least as high. ``evidence`` is the sum of negative log p-values over
    all segments. ``score`` is the probability of label 1, calibrated by isotonic regression on
    out-of-fold evidence.

    The model is fitted on at most ``max_examples`` labeled documents, sampled by hash, with exact
    and near duplicates removed. It keeps the ``max_markers`` most significant words and stems, with
    log-odds smoothed by a Dirichlet ``prior``. Within a text, each word is counted once and each
    stem once per distinct word that has it, so related rare insults can be learned from few
    examples. Texts are scored in full, without truncation.

    A row's score depends only on its text. Null text is treated as empty and has no passages.
    Duplicate rows and null keys are scored normally. Null and conflicting labels are ignored; with
    no labels, every score is 0.5. Empty input returns an empty result.
    """
    texts = docs.select(col(key).alias("id"), text_column(text))
    sample = (
        get_valid_labels(labels, key, label)
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    # The sample is sparse across the corpus partitions, so rebalance it into fewer partitions.
    examples = _deduplicate_examples(
        texts.join(broadcast(sample), "id").hint("rebalance")
    )
    examples = examples.select(
        "label", pmod(xxhash64("id"), _FOLDS).alias("fold"), "text"
    )
    lexicons = _fit_lexicons(examples, prior, max_markers)

    out_of_fold = _with_segments(examples, lexicons)
    log_p_value = _fit_gumbel_tail(out_of_fold.filter("label = 0"))
    evidence = aggregate(
        "segments", lit(0.0), lambda acc, segment: acc - log_p_value(segment)
    )
    calibrator = fit_isotonic(out_of_fold.select(log1p(evidence).alias("raw"), "label"))

    @arrow_udf("double")
    def calibrate(raw_scores: pa.Array) -> pa.Array:
        return pa.array(calibrator(raw_scores.to_numpy()))

    passages = transform(
        "segments",
        lambda segment: segment.withField("p_value", exp(log_p_value(segment))),
    )
    return _with_segments(texts.withColumn("fold", lit(0)), lexicons[-1:]).select(
        col("id").alias(key),
        F.filter(passages, lambda passage: passage["p_value"] <= significance).alias(
            "passages"
        ),
        evidence.alias("evidence"),
        calibrate(log1p(evidence)).alias("score"),
    )


class Lexicon:
    """Log-odds for marker words and stems, with a shared ``penalty`` for all other words."""

    def __init__(self, markers: np.ndarray, log_odds: np.ndarray, penalty: float):
        self._markers = HashIndex(markers)
        self._log_odds = np.append(log_odds, -penalty)

    def segments(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """Return each text's word count and maximal-scoring segments."""
        words = tokenize_words(texts)
        word_ids, form_hashes = _hash_word_forms(words)
        scores = np.max(
            [self._log_odds[self._markers.find(hashes)] for hashes in form_hashes],
            axis=0,
        )[word_ids]
        segments_by_text = [[] for _ in range(len(texts))]
        for row in np.unique(offsets_to_segment_ids(words.offsets)[scores > 0]):
            token_start, token_end = words.offsets[row : row + 2]
            starts, ends = words.code_points(row)
            segments_by_text[row] = [
                {
                    "start": starts[start],
                    "end": ends[end - 1],
                    "log_odds": segment_score,
                }
                for start, end, segment_score in maximal_segments(
                    scores[token_start:token_end]
                )
            ]
        return np.diff(words.offsets), segments_by_text


def _hash_word_forms(words: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's vocabulary index and a hash matrix with one column per distinct word.

    Both the full word and its prefix stems are hashed, so unseen inflections can still match.
    """
    encoded = pc.dictionary_encode(pa.array(words.hashes()))
    word_ids = encoded.indices.to_numpy()
    form_hashes = [encoded.dictionary.to_numpy()]
    token_index_by_word = np.empty(len(encoded.dictionary), np.intp)
    token_index_by_word[word_ids] = np.arange(len(word_ids))
    starts = words.starts[token_index_by_word]
    ends = words.ends[token_index_by_word]
    for stem_length in _STEM_BYTES:
        stems = words._replace(
            starts=starts, ends=np.minimum(ends, starts + stem_length)
        )
        form_hashes.append(mix64(stems.hashes() + stem_length))
    return word_ids, np.stack(form_hashes)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that share a MinHash band with a lower ID, keeping at most one row per ID.

    Otherwise, a heavily duplicated toxic page would make all of its words look toxic.
    """
    examples = materialize_as_table(
        examples.withColumn("row", monotonically_increasing_id())
    )
    signatures = map_texts(examples, _compute_minhash_bands, "bands array<bigint>")
    band_buckets = signatures.select("id", "row", posexplode("bands")).groupBy(
        "pos", "col"
    )
    first_per_bucket = band_buckets.agg(
        F.min("id").alias("id"), min_by("row", "id").alias("row")
    )
    deduplicated = (
        first_per_bucket.groupBy("id", "row").count().filter(col("count") == _BANDS)
    )
    first_row_per_id = (
        deduplicated.groupBy("id").agg(F.min("row").alias("row")).select("row")
    )
    return examples.join(broadcast(materialize_as_table(first_row_per_id)), "row")


def _compute_minhash_bands(texts: pa.Array) -> list:
    words = tokenize_words(texts)
    hashes, offsets = hash_shingles(words.hashes(), words.offsets, 5)
    hashes32 = hashes.astype(np.uint32)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(texts), 2 * _BANDS), np.uint32)
    for hash_index, multiplier in enumerate(minhash_multipliers(2 * _BANDS)):
        signatures[non_empty_rows, hash_index] = np.minimum.reduceat(
            hashes32 * multiplier, offsets[non_empty_rows]
        )
    return [
        to_list_array(
            signatures.view(np.int64).ravel(), _BANDS * np.arange(len(texts) + 1)
        )
    ]


def _count_word_forms(batch: pa.RecordBatch) -> list:
    """Count word and stem occurrences by fold and label, counting each word once per text."""
    words = tokenize_words(batch["text"])
    word_ids, form_hashes = _hash_word_forms(words)
    distinct_word_ids, _, offsets = count_values_per_text(word_ids, words.offsets)
    occurrences = batch.drop_columns("text").take(
        np.tile(offsets_to_segment_ids(offsets), len(form_hashes))
    )
    group_keys = ["form", "fold", "label"]
    occurrences = pa.table(
        occurrences.append_column(
            "form", form_hashes[:, distinct_word_ids].ravel().view(np.int64)
        )
    )
    counts = occurrences.group_by(group_keys, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return [counts[name].combine_chunks() for name in (*group_keys, "count_all")]


def _fit_lexicons(examples: DataFrame, prior: float, max_markers: int) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by a final lexicon on all examples."""
    holdouts = range(_FOLDS + 1)

    def sums_by_holdout_and_label(value: Column) -> list[Column]:
        def sum_training_rows(holdout: int, label: int) -> Column:
            condition = (col("fold") != holdout) & (col("label") == label)
            return coalesce(F.sum(when(condition, value)), lit(0))

        return [
            sum_training_rows(holdout, label)
            for holdout in holdouts
            for label in (0, 1)
        ]

    partial_counts = map_slices(
        examples, _count_word_forms, "form bigint, fold bigint, label int, uses bigint"
    )
    counts = array(*sums_by_holdout_and_label(col("uses"))).alias("counts")
    form_counts = materialize_as_table(partial_counts.groupBy("form").agg(counts))
    count_cols = [col("counts")[i] for i in range(2 * len(holdouts))]
    doc_totals = (
        np.reshape(examples.agg(*sums_by_holdout_and_label(lit(1))).first(), (-1, 2))
        + 1.0
    )
    form_totals = (
        np.reshape(form_counts.agg(*map(F.sum, count_cols)).fillna(0).first(), (-1, 2))
        + 1.0
    )
    # Under the null hypothesis, common words follow the label distribution of documents, while
    # rare words follow that of word occurrences.
    base_rates = np.maximum(
        *(totals[:, 1] / totals.sum(axis=1) for totals in (doc_totals, form_totals))
    ).tolist()

    def compute_fold_association(holdout: int) -> tuple[Column, Column]:
        training_folds = (fold for fold in range(_FOLDS) if fold != holdout)
        support = sum(
            (count_cols[-1] > count_cols[2 * fold + 1]).cast("int")
            for fold in training_folds
        )
        return _compute_association(
            count_cols[2 * holdout],
            count_cols[2 * holdout + 1],
            support,
            base_rates[holdout],
            prior,
        )

    log_odds, deviances = zip(*map(compute_fold_association, holdouts))
    markers = (
        form_counts.filter(greatest(*log_odds) > 0)
        .orderBy(deviances[-1].desc(), "form")
        .limit(max_markers)
        .withColumn("log_odds", array(*log_odds))
        .toArrow()
    )
    if not len(markers):
        return [Lexicon(np.empty(0, np.uint64), np.empty(0), _MIN_PENALTY)] * len(
            holdouts
        )
    hashes = markers["form"].to_numpy().view(np.uint64)
    marker_counts = to_matrix(markers["counts"]).reshape(len(markers), -1, 2)
    lexicons = []
    for holdout, scores in enumerate(to_matrix(markers["log_odds"]).T):
        clean_non_marker_rate, toxic_non_marker_rate = (
            1 - marker_counts[scores > 0, holdout].sum(axis=0) / form_totals[holdout]
        )
        penalty = max(
            math.log(clean_non_marker_rate / toxic_non_marker_rate), _MIN_PENALTY
        )
        lexicons.append(Lexicon(hashes[scores > 0], scores[scores > 0], penalty))
    return lexicons


def _compute_association(
    clean_count: Column,
    toxic_count: Column,
    support: Column,
    base_rate: float,
    prior: float,
) -> tuple[Column, Column]:
    """Return a word form's log-odds (0 for non-markers) and deviance from the toxic base rate."""

    def deviance_term(count: Column, expected_rate: float) -> Column:
        ratio = try_divide(count, (clean_count + toxic_count) * expected_rate)
        return coalesce(count * log(ratio), lit(0.0))

    log_odds = log(
        (toxic_count / base_rate + prior) / (clean_count / (1 - base_rate) + prior)
    )
    deviance = 2 * (
        deviance_term(toxic_count, base_rate)
        + deviance_term(clean_count, 1 - base_rate)
    )
    is_marker = (log_odds >= _MIN_LOG_ODDS) & (deviance >= _MIN_DEVIANCE)
    return (
        when(is_marker & (support >= _MIN_SUPPORT), log_odds).otherwise(0.0),
        deviance,
    )


def _with_segments(df: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    """Replace ``text`` with its word count and segments, using the lexicon for each row's fold."""

    def find_segments(batch: pa.RecordBatch) -> list:
        batch = batch.sort_by("fold")
        fold_offsets = np.searchsorted(
            batch["fold"].to_numpy(), np.arange(len(lexicons) + 1)
        )
        fold_ranges = zip(lexicons, fold_offsets, fold_offsets[1:])
        word_counts, segments_by_fold = zip(
            *(
                lexicon.segments(batch["text"][start:end])
                for lexicon, start, end in fold_ranges
            )
        )
        segments = [
            text_segments
            for fold_segments in segments_by_fold
            for text_segments in fold_segments
        ]
        return [
            *batch.drop_columns("text").columns,
            np.concatenate(word_counts),
            segments,
        ]

    output_schema = f"{df.drop('text').schema.toDDL()}, {_SEGMENTS_SCHEMA}"
    return materialize_as_table(map_slices(df, find_segments, output_schema))


def _fit_gumbel_tail(clean_examples: DataFrame) -> Callable[[Column], Column]:
    """Fit a Gumbel distribution to clean-text segments and return a log p-value function.

    A clean text of n words is expected to have ``n * rate * exp(-decay * excess)`` segments whose
    log-odds exceed ``_MIN_LOG_ODDS`` by at least ``excess``.
    """

    def excess_log_odds(segment: Column) -> Column:
        return segment["log_odds"] - _MIN_LOG_ODDS

    excess_per_text = aggregate(
        "segments", lit(0.0), lambda acc, segment: acc + excess_log_odds(segment)
    )
    totals = clean_examples.agg(
        F.sum("words"), F.sum(size("segments")), F.round(F.sum(excess_per_text), 6)
    ).first()
    num_words, num_segments, total_excess = ((value or 0) + 1 for value in totals)
    rate = num_segments / num_words
    decay = num_segments / total_excess

    def log_p_value(segment: Column) -> Column:
        log_expected = log(col("words") * rate) - decay * excess_log_odds(segment)
        # On underflow, fall back to the log expected count; at that scale it equals the log p-value.
        return coalesce(log(-expm1(-exp(log_expected))), log_expected)

    return log_p_value
