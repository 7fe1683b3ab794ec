"""Graph traversal to any depth in a logarithmic number of iterations."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyline.operators.skew import Lookup, get_max_group_rows, salted_join
from tallyline.session import materialize, materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, identified by a representative node.

    ``edges`` has two non-null columns of the same numeric or string type. Each iteration contracts
    every node into its lowest-hash neighbour, which shrinks the graph by a constant fraction
    regardless of topology (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). Once at most ``get_max_group_rows`` edges remain, a single task runs union-find on them.
    """
    edges = _normalize_edges(edges.toDF("a", "b"))
    contractions = []
    while edges.count() > get_max_group_rows(edges.sparkSession):
        leaders = _choose_leaders(edges, seed=len(contractions))
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            with_leader = salted_join(
                edges, leaders.toDF(endpoint, "leader"), [endpoint]
            )
            edges = with_leader.withColumn(endpoint, col("leader")).drop("leader")
        edges = _normalize_edges(edges)

    labels = materialize(_label_with_union_find(edges))
    for leaders in reversed(contractions):
        labelled = salted_join(
            leaders, labels.toDF("leader", "component"), ["leader"], "left"
        )
        component = coalesce("component", "leader").alias("component")
        labels = materialize(labelled.select("node", component))
    return labels


def find_ancestors(start_nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Return distinct (``node``, ``ancestor``) pairs, counting each start node as its own ancestor.

    ``start_nodes`` has one column of distinct nodes. ``parents`` has two columns, node and parent,
    and may contain cycles. A null or unknown parent ends a chain. Pointer jumping doubles the
    depth covered in each iteration.
    """
    parents = parents.toDF("ancestor", "above")
    known_nodes = Lookup(parents.select(col("ancestor").alias("above")), ["above"])
    jump_table = Lookup(known_nodes.join(parents, "left_semi"), ["ancestor"])
    ancestors = start_nodes.toDF("node").withColumn("ancestor", col("node"))
    pair_count = None

    def follow_pointers(pairs: DataFrame) -> DataFrame:
        return jump_table.join(pairs.toDF("node", "ancestor")).select("node", "above")

    while True:
        ancestors = materialize(ancestors.union(follow_pointers(ancestors)).distinct())
        pair_count, previous_count = ancestors.count(), pair_count
        if pair_count == previous_count:
            return ancestors
        next_jumps = materialize_as_table(
            follow_pointers(jump_table.rows.select("ancestor", "above"))
        )
        if next_jumps.isEmpty():
            return ancestors
        jump_table = Lookup(
            next_jumps.toDF("ancestor", "above"), ["ancestor"], stored=True
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_as_table(canonical_edges.filter("a != b").distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the one with the lowest hash among itself and its neighbours."""
    hash_a = xxhash64(lit(seed), "a")
    hash_b = xxhash64(lit(seed), "b")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("candidate"),
        least(hash_a, hash_b).alias("lot"),
    )
    return materialize(
        candidates.groupBy("node").agg(min_by("candidate", "lot").alias("leader"))
    )


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    """Label components with union-find in one task. The caller must ensure ``edges`` is small."""

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"], batch["b"]):
                parent[find_root(b)] = find_root(a)
        if parent:
            yield pd.DataFrame(
                {"node": list(parent), "component": list(map(find_root, parent))}
            )

    return edges.coalesce(1).mapInPandas(
        label_partition, edges.toDF("node", "component").schema
    )
