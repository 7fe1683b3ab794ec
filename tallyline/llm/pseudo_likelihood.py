"""Score documents with a masked language model trained on the corpus.

A document's pseudo-log-likelihood is the sum of each token's log-probability given its left and
right context (Salazar, Liang, Nguyen and Kirchhoff, "Masked language model scoring", 2020). Tokens
are lower-cased words and runs of punctuation.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from tallyline.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    mix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    concat_ranges,
)
from tallyline.llm.tasks import (
    to_list_array,
    map_slices,
    map_texts,
    sum_over_shards,
    text_column,
)
from tallyline.llm.tokens import tokenize_words
from tallyline.llm.window_network import WindowNetwork
from tallyline.operators.skew import salted_join
from tallyline.session import materialize_as_table, new_scratch_folder

_RARE_TOKEN_ID = 0
_TOKEN_ID_DTYPE = np.uint16
_MIN_STEPS, _MIN_BATCH, _MAX_BATCH = 64, 16, 8192
_SCORE_SCHEMA = "tokens bigint, network_sum double, rare array<bigint>"


class Vocabulary:
    """Maps common token hashes to IDs starting at 1, and out-of-vocabulary tokens to 0."""

    def __init__(self, common_hashes: np.ndarray, window: int):
        self._common = HashIndex(common_hashes)
        self._window = window
        self._edge = len(common_hashes) + 1

    def windows(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a context window of IDs centred on each token, padded at text boundaries."""
        lengths = np.diff(offsets)
        starts = counts_to_offsets(lengths + self._window)
        positions = concat_ranges(starts[:-1], lengths)
        padded = np.full(starts[-1] + 2 * self._window + 1, self._edge, _TOKEN_ID_DTYPE)
        padded[positions + self._window] = self._common.find(hashes) + 1
        return np.lib.stride_tricks.sliding_window_view(padded, 2 * self._window + 1)[
            positions
        ]


class MaskedModel(NamedTuple):
    """A trained network and the frequency table (``token``, ``count``) of its training corpus."""

    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray
    counts: DataFrame
    rare_tokens: int


def train_masked_model(
    docs: DataFrame,
    text: str = "text",
    common_words: int = 16_384,
    window: int = 2,
    embedding_dim: int = 16,
    hidden_dim: int = 31,
    mask_rate: float = 0.15,
    syncs: int = 4,
    epochs: int = 1,
    learning_rate: float = 0.2,
    share_examples: int = 1_000_000,
    seed: int = 0,
) -> MaskedModel:
    """Count all tokens, mask a ``mask_rate`` fraction of them and train a network to predict those.

    The vocabulary is limited to the ``common_words`` most frequent tokens to bound the model size.
    All other tokens map to a single rare class, within which each token's probability is its exact
    relative frequency in the corpus.

    Masked examples are split into ``syncs`` partitions. For each partition, tasks train model
    replicas on shards of about ``share_examples`` examples, and the replicas are averaged before
    the next partition. Masking and ordering derive from hashes of the text, so task retries are
    deterministic.

    Null text is treated as empty, and rows are not deduplicated. If the corpus has no tokens, the
    model is untrained and assigns probability 1 to every text.
    """
    if not 0 < common_words < np.iinfo(_TOKEN_ID_DTYPE).max:
        raise ValueError(
            f"common_words must be from 1 to {np.iinfo(_TOKEN_ID_DTYPE).max - 1}"
        )
    texts = docs.select(text_column(text))
    partial_counts = map_slices(texts, _count_tokens, "token bigint, count bigint")
    counts = materialize_as_table(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    top_tokens = counts.orderBy(desc("count"), "token").limit(common_words).toArrow()
    common_hashes, common_counts = (column.to_numpy() for column in top_tokens.columns)
    rare_count = (
        (counts.agg(F.sum("count")).first()[0] or 0) - int(common_counts.sum()) + 1
    )

    vocabulary = Vocabulary(common_hashes.view(np.uint64), window)
    network = WindowNetwork(
        np.append(rare_count, common_counts), window, embedding_dim, hidden_dim
    )
    weights = network.initial_weights(seed)
    masked_examples = _build_masked_examples(texts, vocabulary, mask_rate, syncs, seed)
    partition_sizes = sorted(masked_examples.groupBy("part").sum("size").collect())
    for step, (partition_id, size) in enumerate(partition_sizes * epochs):
        examples = masked_examples.filter(col("part") == partition_id)
        num_shards = math.ceil(size / share_examples)
        decayed_lr = learning_rate / math.sqrt(1 + step)
        weighted_sum = _train_replicas(
            examples, num_shards, network, weights, decayed_lr
        )
        weights = (weighted_sum / size).astype(np.float32)
    return MaskedModel(vocabulary, network, weights, counts, rare_count)


def score_documents(
    docs: DataFrame, model: MaskedModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Compute each row's number of ``tokens``, total ``log_likelihood`` and ``pseudo_perplexity``.

    Every token is scored. Tokens not seen in training are treated as having a count of 1. Texts
    that are null or have no tokens get log-likelihood 0 and a null perplexity. Duplicate rows and
    null keys are scored normally. Empty input returns an empty result.
    """
    vocabulary, network, weights, counts, rare_count = model

    def predict(texts: pa.Array) -> list:
        tokens = tokenize_words(texts, symbols=True)
        hashes = tokens.hashes()
        windows = vocabulary.windows(hashes, tokens.offsets)
        log_probs = network.log_probabilities(weights, windows)
        rare_idx = np.flatnonzero(windows[:, network.window] == _RARE_TOKEN_ID)
        rare_hashes = to_list_array(
            hashes[rare_idx].view(np.int64), np.searchsorted(rare_idx, tokens.offsets)
        )
        return [
            np.diff(tokens.offsets),
            segment_sums(log_probs, tokens.offsets),
            rare_hashes,
        ]

    scored = map_texts(
        docs.select(col(key).alias("id"), text_column(text)), predict, _SCORE_SCHEMA
    )
    scored = materialize_as_table(
        scored.withColumn("row", monotonically_increasing_id())
    )
    rare_tokens = scored.select("row", explode("rare").alias("token"))
    rare_tokens = salted_join(rare_tokens, counts, ["token"], "left")
    rare_log_prob = log(coalesce("count", lit(1)) / rare_count)
    rare_sums = rare_tokens.groupBy("row").agg(F.sum(rare_log_prob).alias("rare_sum"))
    log_likelihood = col("network_sum") + coalesce("rare_sum", lit(0.0))
    return scored.join(rare_sums, "row", "left").select(
        col("id").alias(key),
        "tokens",
        log_likelihood.alias("log_likelihood"),
        exp(-try_divide(log_likelihood, "tokens")).alias("pseudo_perplexity"),
    )


def _count_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    hashes = tokenize_words(batch["text"], symbols=True).hashes()
    return np.unique(hashes.view(np.int64), return_counts=True)


def _build_masked_examples(
    texts: DataFrame,
    vocabulary: Vocabulary,
    mask_rate: float,
    num_partitions: int,
    seed: int,
) -> DataFrame:
    """Build packed context windows for masked tokens, stored by ``part`` for partition pruning."""

    def sample_windows(batch: pa.RecordBatch) -> list:
        tokens = tokenize_words(batch["text"], symbols=True)
        hashes = tokens.hashes()
        lengths = np.diff(tokens.offsets)
        text_hashes = np.diff(
            np.cumulative_sum(hashes, include_initial=True)[tokens.offsets]
        )
        position_salts = concat_ranges(seed, lengths).view(np.uint64) * GOLDEN_RATIO_64
        uniform = (
            mix64(text_hashes[offsets_to_segment_ids(tokens.offsets)] + position_salts)
            / 2.0**64
        )
        is_masked = uniform < mask_rate
        windows = vocabulary.windows(hashes, tokens.offsets)[is_masked]
        partition_ids = (uniform[is_masked] / mask_rate * num_partitions).astype(
            np.int32
        )
        unique_ids, counts = np.unique(partition_ids, return_counts=True)
        return [
            counts,
            [windows[partition_ids == i].tobytes() for i in unique_ids],
            unique_ids,
        ]

    packed_df = map_slices(
        texts, sample_windows, "size bigint, windows binary, part int"
    )
    folder = new_scratch_folder(texts.sparkSession, "masked")
    packed_df.write.partitionBy("part").parquet(folder)
    return texts.sparkSession.read.schema(packed_df.schema).parquet(folder)


def _train_replicas(
    packed_df: DataFrame,
    num_shards: int,
    network: WindowNetwork,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train one replica per shard and sum their parameters, weighted by example count."""

    def train_shard(shard: pa.Table) -> np.ndarray:
        packed = b"".join(sorted(shard["windows"].to_pylist()))
        examples = np.frombuffer(packed, _TOKEN_ID_DTYPE).reshape(
            -1, 2 * network.window + 1
        )
        shuffled = examples[
            np.random.default_rng(len(examples)).permutation(len(examples))
        ]
        batch_size = min(max(len(examples) // _MIN_STEPS, _MIN_BATCH), _MAX_BATCH)
        return network.train(weights, shuffled, batch_size, learning_rate) * len(
            examples
        )

    sharded = packed_df.withColumn("share", pmod(xxhash64("windows"), num_shards))
    return sum_over_shards(sharded, num_shards, train_shard)
