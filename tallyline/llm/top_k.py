"""Exact top-k inner product search over sharded vectors, with one ball tree per shard."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyline.llm.ball_tree import LOWEST, TopKSearch
from tallyline.session import materialize_as_table

_RESULT_SCHEMA = "query_id bigint, id bigint, score bigint"
_ROUND_GROWTH_FACTOR = 16


def quantize(vector: str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null or non-finite."""

    def quantize_component(value: Column) -> Column:
        as_double = value.cast("double")
        return when(F.abs(as_double) < math.inf, floor(as_double * scale))

    return transform(vector, quantize_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    skip_own: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return the top ``k`` keys by ``score`` for each ``query_id``, with a one-based ``rank``.

    Both inputs need an integer key and an integer vector; see ``quantize``. Scores are exact inner
    products, and ties are broken by ascending key. ``skip_own`` excludes self-matches, meaning rows
    with the same key as the query.

    Vectors are hash-partitioned by key into shards and queries into blocks, so a task holds one of
    each regardless of data distribution, and neither table is broadcast. Shards are searched in
    rounds of increasing size. After each round, every query's current kth score becomes the
    threshold for pruning ball tree nodes in the remaining shards.

    Rows with a null key, vector or component are dropped. Shorter vectors are zero-padded, and
    scores saturate at the 64-bit limits. Duplicate keys keep only the lexicographically smallest
    vector. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = _get_valid_vectors(vectors, key, vector)
    queries = _get_valid_vectors(queries, key, vector)
    num_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    vectors = vectors.withColumn("shard", pmod(xxhash64("id"), num_shards))
    queries = queries.withColumn("block", pmod(xxhash64("id"), num_blocks))

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        matches = np.empty((3, 0), np.int64)
        if len(shard) and len(block):
            matches = _search_shard(shard, block, k, skip_own, leaf_rows)
        return pa.table(list(matches), names=["query_id", "id", "score"])

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    top_k, first_shard = None, 0
    while first_shard < num_shards:
        last_shard = min(first_shard * _ROUND_GROWTH_FACTOR, num_shards - 1)
        round_vectors = vectors.filter(col("shard").between(first_shard, last_shard))
        replicated_vectors = round_vectors.withColumn(
            "block", _explode_range(0, num_blocks - 1)
        )
        replicated_queries = _with_score_thresholds(queries, top_k, k).withColumn(
            "shard", _explode_range(first_shard, last_shard)
        )
        cogrouped = replicated_vectors.groupBy("shard", "block").cogroup(
            replicated_queries.groupBy("shard", "block")
        )
        candidates = cogrouped.applyInArrow(search_cogroup, _RESULT_SCHEMA)
        if top_k is not None:
            candidates = candidates.union(top_k.drop("rank"))
        top_k = materialize_as_table(
            candidates.withColumn("rank", rank).filter(col("rank") <= k)
        )
        first_shard = last_shard + 1
    return top_k.select("query_id", "rank", col("id").alias(key), "score")


def _get_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    typed = df.select(col(key).cast("bigint"), col(vector).cast("array<bigint>"))
    is_valid = col("id").isNotNull() & ~exists("vector", isnull)
    return materialize_as_table(typed.toDF("id", "vector").filter(is_valid))


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first).cast("bigint"), lit(last).cast("bigint")))


def _with_score_thresholds(
    queries: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    """Add each query's current kth score as ``floor``, or null if it has fewer than k results."""
    if top_k is None:
        return queries.withColumn("floor", lit(None).cast("bigint"))
    thresholds = top_k.filter(col("rank") == k).select("query_id", "score")
    return queries.join(thresholds.toDF("id", "floor"), "id", "left")


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, skip_own: bool, leaf_rows: int
) -> list:
    max_lengths = (
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (shard, block)
    )
    num_dims = max(*max_lengths, 1)
    _, ids, vectors = _deduplicate_by_id(shard, num_dims)
    query_indices, query_ids, queries = _deduplicate_by_id(block, num_dims)
    thresholds = block["floor"].fill_null(LOWEST).to_numpy()[query_indices]
    exclude_self = np.isin(query_ids, ids) & skip_own
    excluded_rows = np.where(exclude_self, np.searchsorted(ids, query_ids), -1)
    search = TopKSearch(vectors, queries, excluded_rows, thresholds, k, leaf_rows)
    has_match = search.rows < len(ids)
    return [
        query_ids[has_match.nonzero()[0]],
        ids[search.rows[has_match]],
        search.scores[has_match],
    ]


def _deduplicate_by_id(
    table: pa.Table, num_dims: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep one row per ID and return the row indices, IDs and zero-padded vectors, sorted by ID."""
    ids = table["id"].to_numpy()
    vectors = np.zeros((len(ids), num_dims), np.int64)
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    vectors[np.arange(num_dims) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    unique_ids, row_indices = np.unique(ids, return_index=True)
    if len(unique_ids) < len(ids):
        order = np.lexsort([*vectors.T[::-1], ids])
        row_indices = order[np.searchsorted(ids[order], unique_ids)]
    return row_indices, unique_ids, vectors[row_indices]
