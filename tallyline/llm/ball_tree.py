"""Exact maximum inner product search in one shard, by branch and bound (Ram and Gray, 2012)."""

from __future__ import annotations

import numpy as np

LOWEST, HIGHEST = -(2**63 - 1), 2**63 - 1

_FLOAT64_EXACT_LIMIT = 2.0**52
_INT64_EXACT_LIMIT = 2.0**62
_ROUNDING_MARGIN = 1e-9


class BallTreeNode:
    """A ball tree node whose matrix ``rows`` all lie within ``radius`` of ``centre``."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, leaf_rows: int):
        node_points = points[rows]
        self.rows = rows
        self.centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - self.centre, axis=1)
        norm_bound = distances.max() + np.linalg.norm(self.centre)
        self.radius = distances.max() + _ROUNDING_MARGIN * norm_bound
        self.children = []
        if len(rows) > leaf_rows:
            # Split by rank along the widest direction so duplicates cannot unbalance the tree.
            pivot_a = node_points[distances.argmax()]
            pivot_b = node_points[
                np.linalg.norm(node_points - pivot_a, axis=1).argmax()
            ]
            halves = np.array_split(
                rows[np.argsort(node_points @ (pivot_b - pivot_a), kind="stable")], 2
            )
            self.children = [
                BallTreeNode(points, np.sort(half), leaf_rows) for half in halves
            ]


class TopKSearch:
    """Top-``k`` inner product search over integer ``vectors`` for a batch of queries.

    ``scores`` and ``rows`` hold the results in descending score order, with ties broken by lowest
    row index. Unfilled slots have the row index ``len(vectors)``. ``excluded_rows`` gives each
    query's own row, which is skipped. ``min_scores`` gives a previously known kth-best score for
    each query; candidates below it are pruned.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        queries: np.ndarray,
        excluded_rows: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        leaf_rows: int,
    ):
        self._vectors = vectors
        self._queries = queries
        self._own_rows = excluded_rows
        self._points = vectors.astype(np.float64)
        self._probes = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._probes, axis=1)
        self._largest = self._norms.max() * np.linalg.norm(self._points, axis=1).max()
        self.scores = np.repeat(min_scores[:, None], k, axis=1)
        self.rows = np.full_like(self.scores, len(vectors))
        self.products = 0
        root = BallTreeNode(self._points, np.arange(len(vectors)), leaf_rows)
        query_ids = np.arange(len(queries))
        self._visit(root, query_ids, self._bounds(root, query_ids))

    def _bounds(self, node: BallTreeNode, query_ids: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any point in the node."""
        bounds = (
            self._probes[query_ids] @ node.centre + self._norms[query_ids] * node.radius
        )
        return np.maximum(bounds, LOWEST)

    def _visit(
        self, node: BallTreeNode, query_ids: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Prune queries by upper bound, then search the child with the higher bound first."""
        query_ids = query_ids[bounds >= self.scores[query_ids, -1]]
        if not len(query_ids):
            return
        if not node.children:
            self._scan(node.rows, query_ids)
            return
        left, right = node.children
        left_bounds = self._bounds(left, query_ids)
        right_bounds = self._bounds(right, query_ids)
        left_first = left_bounds >= right_bounds
        self._visit(left, query_ids[left_first], left_bounds[left_first])
        self._visit(right, query_ids, right_bounds)
        self._visit(left, query_ids[~left_first], left_bounds[~left_first])

    def _scan(self, rows: np.ndarray, query_ids: np.ndarray) -> None:
        scores = self._inner_products(query_ids, rows)
        self.products += scores.size
        kth_score = self.scores[query_ids, -1:]
        kth_row = self.rows[query_ids, -1:]
        is_better = (scores > kth_score) | (scores == kth_score) & (rows < kth_row)
        is_better &= rows != self._own_rows[query_ids, None]
        improved = is_better.any(axis=1)
        query_ids = query_ids[improved]
        is_better = is_better[improved]
        scores = np.hstack(
            [self.scores[query_ids], np.where(is_better, scores[improved], LOWEST)]
        )
        rows = np.hstack(
            [self.rows[query_ids], np.where(is_better, rows, len(self._vectors))]
        )
        top_k = np.lexsort((rows, -scores))[:, : self.scores.shape[1]]
        self.scores[query_ids] = np.take_along_axis(scores, top_k, axis=1)
        self.rows[query_ids] = np.take_along_axis(rows, top_k, axis=1)

    def _inner_products(self, query_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute inner products using the fastest dtype that represents them exactly."""
        if self._largest < _FLOAT64_EXACT_LIMIT:
            return (self._probes[query_ids] @ self._points[rows].T).astype(np.int64)
        dtype = np.int64 if self._largest < _INT64_EXACT_LIMIT else object
        products = (
            self._queries[query_ids].astype(dtype) @ self._vectors[rows].astype(dtype).T
        )
        return products.clip(LOWEST, HIGHEST).astype(np.int64)
