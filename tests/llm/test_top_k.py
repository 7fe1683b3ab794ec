"""Test top-k inner product search against a brute-force reference."""

import math
import random

import numpy as np
import pytest

from tallyline.llm.ball_tree import HIGHEST, LOWEST, TopKSearch
from tallyline.llm.queries import nearest_embeddings
from tallyline.llm.queries_sql import NEAREST_EMBEDDINGS
from tallyline.llm.top_k import top_inner_products
from tests.llm.corpus import with_clashing_columns
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_folder,
    make_df,
    write_tables,
)


def table(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id bigint, embedding array<bigint>", rows)
    )


def reference_top_k(vectors, queries, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in vectors
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize("largest", [1, 100, 2**29])
def test_sharded_search_matches_brute_force_including_ties(spark, largest):
    rng = random.Random(largest)
    vectors = [
        (
            vec_id,
            (
                [rng.randint(-largest, largest) for _ in range(5)]
                if vec_id % 3
                else [1, 0, 1, 0, 1]
            ),
        )
        for vec_id in range(-50, 350)
    ]
    queries = [*vectors[::7], (1000, [0] * 5)]
    result_df = top_inner_products(
        table(spark, vectors),
        table(spark, queries),
        5,
        shard_rows=20,
        block_rows=25,
        leaf_rows=3,
    )
    assert_rows(result_df, reference_top_k(vectors, queries, 5))


def test_bounds_and_score_thresholds_prune_search():
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (16, 8))
    vectors = centres[rng.integers(16, size=4096)] + rng.integers(-9, 9, (4096, 8))
    no_excluded_rows = np.full(16, -1)
    baseline = TopKSearch(
        vectors, centres, no_excluded_rows, np.full(16, LOWEST), 5, 32
    )
    assert np.array_equal(baseline.scores, -np.sort(-centres @ vectors.T)[:, :5])
    assert baseline.products < 16 * 4096 / 3
    thresholded = TopKSearch(
        vectors, centres, no_excluded_rows, 2 * baseline.scores[:, 0], 5, 32
    )
    assert (
        thresholded.products < baseline.products / 3
        and (thresholded.rows == 4096).all()
    )


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [2, 3]),
        (1, [2, 3]),
        (2, [5]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9]),
    ]
    rows += [(6, [2**62, 2**62]), (7, [1, 1, 1]), (7, [9, 9, 9])]
    result_df = top_inner_products(table(spark, rows), table(spark, rows[:2]), 9)
    assert_rows(
        result_df, [(1, 1, 6, HIGHEST), (1, 2, 2, 10), (1, 3, 7, 5), (1, 4, 3, 0)]
    )


def test_empty_vectors_or_queries(spark):
    single_row_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert top_inner_products(single_row_df, empty_df, 5).isEmpty()
    assert top_inner_products(empty_df, single_row_df, 5).isEmpty()
    assert_rows(
        top_inner_products(single_row_df, single_row_df, 5, skip_own=False),
        [(1, 1, 1, 1)],
    )


def test_query_rounds_down_and_drops_non_finite_embeddings(spark, tmp_path):
    rows = [
        (0, [1.0]),
        (1, [-0.001]),
        (2, [math.nan]),
        (3, [-math.inf]),
        (50, [None]),
        (100, None),
    ]
    embeddings_df = make_df(spark, "vec_id bigint, embedding array<float>", rows)
    result_df = nearest_embeddings(
        spark, write_tables(tmp_path, embeddings=embeddings_df)
    )
    assert_rows(result_df, [(0, 1, 1, -256)])


def test_query_matches_reference_sql(spark):
    folder = data_folder("sf0.1")
    assert_matches_sql(nearest_embeddings(spark, folder), NEAREST_EMBEDDINGS, folder)
