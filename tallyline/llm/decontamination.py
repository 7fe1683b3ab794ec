"""Benchmark contamination detection for training documents.

MinHash estimates Jaccard similarity, which is near zero for a short item and a long document even
if one contains the other. Partitioning by size addresses this (Zhu, Nargesian, Pu and Miller, "LSH
Ensemble", 2016): items are grouped into power-of-two size classes, and each class is compared with
overlapping document windows of twice its maximum size. A containment threshold then implies a
Jaccard threshold, which determines how many hash functions the class needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from tallyline.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    minhash_multipliers,
    counts_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    concat_ranges,
)
from tallyline.llm.tasks import map_slices, text_column
from tallyline.llm.tokens import tokenize_words, hash_shingles, count_values_per_text
from tallyline.session import materialize_as_table

_INDEX_BYTES_PER_ITEM = 2048
_INDEX_BYTES_PER_TEXT_BYTE = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    shingle_words: int = 5,
    min_containment: float = 0.8,
    miss_rate: float = 1e-6,
    index_bytes: int = 64 << 20,
) -> DataFrame:
    """Return one row per (document, benchmark item) pair where the document contains the item.

    ``containment`` is ``shared_shingles / item_shingles``: the fraction of the item's distinct
    shingles that occur anywhere in the document. Case and punctuation are ignored. Every MinHash
    candidate is verified, so no row is below ``min_containment``. The false negative probability
    is at most ``miss_rate``, even if the item's shingles are scattered across the document.

    The documents are never shuffled. The benchmark is hash-partitioned into indexes with an
    estimated size of ``index_bytes``, and the documents are scanned once per index.

    A text shorter than a shingle is treated as one shingle, so such an item matches only an equal
    document. Null texts and texts without words never match. Benchmark items are deduplicated,
    duplicate documents are reported separately, and null keys are preserved. The result is empty
    if either input is empty.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    texts_df = docs.select(col(key).alias("id"), text_column(text))
    items_df = benchmark.select(col(item_key).alias("item"), text_column(item_text))
    text_index_bytes = octet_length("text").cast("bigint") * _INDEX_BYTES_PER_TEXT_BYTE
    estimated_bytes = (
        items_df.agg(F.sum(text_index_bytes + _INDEX_BYTES_PER_ITEM)).first()[0] or 1
    )
    num_shards = math.ceil(estimated_bytes / index_bytes)

    match_dfs = []
    for shard in range(num_shards):
        shard_df = items_df.filter(
            pmod(xxhash64("item", "text"), num_shards) == shard
        ).distinct()
        matches_df = _scan(
            texts_df, shard_df, shingle_words, min_containment, miss_rate
        )
        # Materialize each result to release its index before building the next one.
        match_dfs.append(materialize_as_table(matches_df))
    return reduce(DataFrame.union, match_dfs).select(
        col("id").alias(key),
        col("item").alias(item_key),
        "shared_shingles",
        "item_shingles",
        (col("shared_shingles") / col("item_shingles")).alias("containment"),
    )


def _scan(
    texts_df: DataFrame,
    items_df: DataFrame,
    shingle_words: int,
    min_containment: float,
    miss_rate: float,
) -> DataFrame:
    item_keys, item_texts = (
        column.combine_chunks() for column in items_df.toArrow().columns
    )
    index = ContainmentIndex(item_texts, shingle_words, min_containment, miss_rate)

    def search_batch(batch: pa.RecordBatch) -> list:
        rows, items, shared_counts = index.search(batch["text"])
        return [
            batch["id"].take(rows),
            item_keys.take(items),
            shared_counts,
            index.sizes[items],
        ]

    key_schema = f"{texts_df.select('id').schema.toDDL()}, {items_df.select('item').schema.toDDL()}"
    return map_slices(
        texts_df,
        search_batch,
        f"{key_schema}, shared_shingles bigint, item_shingles bigint",
    )


class ContainmentIndex:
    """An index of item shingles, with MinHash buckets for each size class and hash function."""

    def __init__(
        self, texts: pa.Array, shingle_words: int, threshold: float, miss_rate: float
    ):
        self._shingle_words = shingle_words
        self._threshold = threshold
        self._shingles, _, self._offsets = count_values_per_text(*self._shingle(texts))
        self.sizes = np.diff(self._offsets)

        nonempty = np.flatnonzero(self.sizes)
        size_classes = 1 << np.ceil(np.log2(self.sizes[nonempty])).astype(np.int64)
        self._functions = {
            size: self._functions_for(
                self.sizes[nonempty][size_classes == size].min(), size, miss_rate
            )
            for size in np.unique(size_classes).tolist()
        }
        self._multipliers = minhash_multipliers(
            max(self._functions.values(), default=0)
        )

        values = self._shingles.astype(np.uint32)
        keys = np.empty((len(self._multipliers), len(nonempty)), np.uint64)
        for hash_idx, multiplier in enumerate(self._multipliers):
            minhashes = np.minimum.reduceat(
                values * multiplier, self._offsets[nonempty]
            )
            keys[hash_idx] = _bucket_keys(
                minhashes, size_classes.view(np.uint64), hash_idx
            )
        order = np.argsort(keys, axis=None)
        buckets, counts = np.unique(keys, return_counts=True)
        self._buckets = HashIndex(buckets)
        self._bucket_offsets = counts_to_offsets(counts)
        self._members = np.tile(nonempty.astype(np.int32), len(keys))[order]

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return matches as a (3, n) array: text indices, item indices, shared shingle counts."""
        hashes, offsets = self._shingle(texts)
        hits = np.unique(
            np.concatenate([np.empty(0, np.int64), *self._hits(hashes, offsets)])
        )
        rows, row_starts = np.unique(hits >> 32, return_index=True)
        matches = [np.empty((3, 0), np.int64)]
        for row, buckets in zip(rows, np.split(hits & 0xFFFFFFFF, row_starts[1:])):
            starts = self._bucket_offsets[buckets]
            ends = self._bucket_offsets[buckets + 1]
            items = np.unique(self._members[concat_ranges(starts, ends - starts)])
            shared_counts = self._shared(items, hashes[offsets[row] : offsets[row + 1]])
            candidates = np.stack([np.full(len(items), row), items, shared_counts])
            matches.append(
                candidates[:, shared_counts / self.sizes[items] >= self._threshold]
            )
        return np.hstack(matches)

    def _hits(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the bucket hits of each text's windows, packed as ``text_id << 32 | bucket``.

        A window spans two adjacent blocks of the class size. Each class's block minima are derived
        from the next smaller class, so the shingles are hashed only once per hash function.
        """
        layouts, prev_size = [], 1
        for size, num_hashes in self._functions.items():
            counts = -(-np.diff(offsets) // (size // prev_size))
            starts = concat_ranges(offsets[:-1], counts, size // prev_size)
            offsets = counts_to_offsets(counts)
            text_ids = offsets_to_segment_ids(offsets)
            next_blocks = np.minimum(
                np.arange(len(text_ids)) + 1, offsets[text_ids + 1] - 1
            )
            layouts.append((size, num_hashes, starts, next_blocks, text_ids))
            prev_size = size

        values = hashes.astype(np.uint32)
        for hash_idx, multiplier in enumerate(self._multipliers):
            minhashes = values * multiplier
            for size, num_hashes, starts, next_blocks, text_ids in layouts:
                minhashes = np.minimum.reduceat(minhashes, starts)
                if hash_idx < num_hashes:
                    window_minhashes = np.minimum(
                        minhashes, minhashes.take(next_blocks)
                    )
                    buckets = self._buckets.find(
                        _bucket_keys(window_minhashes, size, hash_idx)
                    )
                    hit_indices = np.flatnonzero(buckets >= 0)
                    yield text_ids[hit_indices] << 32 | buckets[hit_indices]

    def _shared(self, items: np.ndarray, text_shingles: np.ndarray) -> np.ndarray:
        item_shingles = self._shingles[
            concat_ranges(self._offsets[items], self.sizes[items])
        ]
        sorted_shingles = np.sort(text_shingles)
        is_shared = (
            sorted_shingles.take(
                np.searchsorted(sorted_shingles, item_shingles), mode="clip"
            )
            == item_shingles
        )
        return segment_sums(is_shared, counts_to_offsets(self.sizes[items])).astype(
            np.int64
        )

    def _functions_for(self, min_item_size: int, size: int, miss_rate: float) -> int:
        """Return the number of hash functions a size class needs to meet ``miss_rate``.

        A hash function finds an item when the item's MinHash equals that of a window in the text.
        """
        collision_prob = self._threshold * min_item_size / (2 * size + min_item_size)
        return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))

    def _shingle(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = tokenize_words(texts)
        return hash_shingles(words.hashes(), words.offsets, self._shingle_words)


def _bucket_keys(
    minhashes: np.ndarray, size: np.ndarray | int, hash_idx: int
) -> np.ndarray:
    return (
        minhashes.astype(np.uint64) + ((size << 12) + hash_idx << 32)
    ) * GOLDEN_RATIO_64
