"""Near-duplicate text clustering based on the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyline.functions.values import literal_array
from tallyline.llm.bit_slices import BITS, find_hamming_pairs
from tallyline.llm.tasks import map_texts, text_column
from tallyline.operators.graph import connected_components
from tallyline.operators.skew import Lookup, join_lookup, with_group_aggregates
from tallyline.session import materialize_as_table

_SEED = 42
_MAX_SHARED_BLOCKS = 4


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the minimum key in its component.

    Two rows are connected if their fingerprints differ in at most ``max_distance`` bits. The search
    is exact. Fingerprints are deduplicated first, and each task emits a spanning forest of the
    edges it finds, so a large group of duplicates is never expanded into all of its pairs.
    ``tile_rows`` controls how finely oversized buckets are split; it does not affect the result.

    Null or blank text has fingerprint 0 and is matched normally. Duplicate rows are preserved.
    Rows with a null key are clustered but never determine the component ID. Empty input returns
    an empty result.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")

    def compute_fingerprints(texts: pa.Array) -> list:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [
            np.array(
                [fingerprint(text_bytes, shingle_words) for text_bytes in encoded],
                np.int64,
            )
        ]

    texts = docs.select(col(key).alias("id"), text_column(text))
    fingerprinted = materialize_as_table(
        map_texts(texts, compute_fingerprints, "fingerprint bigint")
    )
    deduplicated = materialize_as_table(
        fingerprinted.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )

    edges = link_fingerprints(
        deduplicated.select("fingerprint"), max_distance, tile_rows
    )
    components = (
        connected_components(edges)
        .toDF("fingerprint", "group")
        .join(deduplicated, "fingerprint")
    )
    labeled = with_group_aggregates(
        components, ["group"], F.min("first_id").alias("least_id")
    )
    component_ids = deduplicated.join(
        labeled.select("fingerprint", "least_id"), "fingerprint", "left"
    ).select("fingerprint", coalesce("least_id", "first_id").alias("component_id"))
    clustered = join_lookup(fingerprinted, component_ids, ["fingerprint"])
    return clustered.select(col("id").alias(key), "fingerprint", "component_id")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text: the bitwise majority of XXH64 shingle hashes.

    The text is split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle
    is counted, and a text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def build_bucket_masks(
    num_fingerprints: int, max_distance: int, tile_rows: int
) -> list[int]:
    """Build signed bit masks such that any two near-duplicate fingerprints match on at least one.

    The bits are partitioned into blocks, of which at most ``max_distance`` can differ (Manku, Jain
    and Das Sarma, 2007). Larger inputs use more blocks so that an average bucket fits in a tile.
    """
    for shared in range(1, min(_MAX_SHARED_BLOCKS, BITS - max_distance) + 1):
        num_blocks = max_distance + shared
        if 2 * num_fingerprints <= tile_rows << (BITS // num_blocks * shared):
            break
    return _random_block_masks(num_blocks, shared, deal=0)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all near-duplicate pairs.

    The input must contain distinct ``fingerprint`` values.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [column.to_numpy() for column in batch.columns]]
            )
            complete_tiles, buffer = np.hsplit(
                buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
            )
            yield _spanning_forest(*complete_tiles, max_distance)
        yield _spanning_forest(*buffer, max_distance)

    tiles = assign_tiles(fingerprints, max_distance, tile_rows).repartition("tile")
    return tiles.sortWithinPartitions("tile").mapInArrow(
        find_edges, "a bigint, b bigint"
    )


def assign_tiles(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Assign distinct fingerprints to bounded-size tiles so each near-duplicate pair shares one."""
    bucketed = _assign_buckets(fingerprints, max_distance, tile_rows)
    # Split oversized buckets into chunks and create one tile for each pair of chunks.
    num_chunks = coalesce(ceil(col("count") / tile_rows), lit(1))
    chunk = pmod(xxhash64("fingerprint"), num_chunks)
    paired_chunk = pmod(chunk + col("step"), num_chunks)
    steps = explode(sequence(lit(1), greatest(num_chunks - 1, lit(1))))
    tile = xxhash64(
        "bucket", least(chunk, paired_chunk), greatest(chunk, paired_chunk)
    ).alias("tile")
    return bucketed.withColumn("step", steps).select(tile, "fingerprint")


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return (``fingerprint``, ``bucket``) rows, with the bucket's ``count`` if it is oversized.

    The number of tiles is quadratic in bucket size, so very large buckets are recursively split
    with a new bit permutation for as long as that at least halves their comparisons.
    """

    def split_buckets(df: DataFrame, masks: list[int]) -> DataFrame:
        bucket = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
        masked = df.withColumn("mask", explode(literal_array(masks, "bigint")))
        return masked.select(
            "fingerprint", bucket.alias("bucket"), col("bucket").alias("parent")
        )

    masks = build_bucket_masks(fingerprints.count(), max_distance, tile_rows)
    bucketed = split_buckets(fingerprints.withColumn("bucket", lit(0)), masks)
    finalized = []
    split_threshold = (max_distance + 2) * tile_rows
    while True:
        oversized = bucketed.groupBy("bucket").count().filter(col("count") > tile_rows)
        oversized = Lookup(
            oversized, ["bucket"], very_large=count_if(col("count") > split_threshold)
        )
        bucketed = oversized.join(bucketed.drop("parent"), "left")
        if not oversized.summary["very_large"]:
            return reduce(DataFrame.unionByName, finalized, bucketed)
        masks = _random_block_masks(max_distance + 1, shared=1, deal=len(finalized) + 1)
        sub_buckets = materialize_as_table(
            split_buckets(bucketed.filter(col("count") > split_threshold), masks)
        )
        comparisons = F.sum(col("count") ** 2)
        parent_size = F.sum("count") / len(masks)
        splittable = sub_buckets.groupBy("parent", "bucket").count().groupBy("parent")
        splittable = splittable.agg(
            (2 * comparisons <= parent_size**2).alias("halved")
        ).filter("halved")
        split_parents = Lookup(splittable.select("parent"), ["parent"])
        unsplit = split_parents.join(
            bucketed.withColumn("parent", col("bucket")), "left_anti"
        )
        finalized.append(unsplit.drop("parent"))
        bucketed = split_parents.join(sub_buckets, "left_semi")


def _random_block_masks(num_blocks: int, shared: int, deal: int) -> list[int]:
    """Randomly partition the bits into blocks and return a mask per set of ``shared`` blocks.

    ``deal`` is the random seed for the bit permutation.
    """
    bits = np.random.default_rng(deal).permutation(BITS).tolist()
    block_masks = [
        sum(1 << bit for bit in bits[block::num_blocks]) for block in range(num_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, shared)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _spanning_forest(
    tile_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link each non-root fingerprint to its union-find root per tile. Requires sorted tile IDs."""
    roots = np.arange(len(tile_ids))
    tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
    for left, right in find_hamming_pairs(
        fingerprints.view(np.uint64), tile_ends, max_distance
    ):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
    )
