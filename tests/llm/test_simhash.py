"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyline.llm.bit_slices import find_hamming_pairs
from tallyline.llm.queries import simhash_groups
from tallyline.llm.simhash import (
    build_bucket_masks,
    assign_tiles,
    near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import (
    assert_rows,
    data_folder,
    make_df,
    collect_rows,
    read_table_rows,
)


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), 42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows, radius=4):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if (
            fingerprints[i] ^ fingerprints[j]
        ).bit_count() <= radius and j not in groups[i]:
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    group_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, fp, group_id)
        for (doc_id, _), fp, group_id in zip(rows, fingerprints, group_ids)
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_bit_sliced_hamming_pairs_match_brute_force(radius):
    rng = random.Random(radius)
    centre = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randrange(radius + 3)) for _ in range(300))
    fingerprints = [centre ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    limits = np.repeat([1, 64, 130, 300], [1, 63, 66, 170])
    batches = find_hamming_pairs(np.array(fingerprints, np.uint64), limits, radius)
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i, j in combinations(range(300), 2)
        if j < limits[i] and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "count, tables", [(1000, 5), (10**8, 15), (10**10, 35), (10**13, 70)]
)
def test_fingerprints_within_radius_share_a_bucket_at_every_corpus_size(count, tables):
    masks = build_bucket_masks(count, 4, 2048)
    rng = random.Random(count)
    assert len(masks) == tables
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & differing_bits for mask in masks)


def test_splits_skewed_bucket_to_avoid_quadratic_comparisons(spark):
    rng = random.Random(0)
    shared_mask = build_bucket_masks(3000, 4, 16)[0] % 2**64
    free_bits = [bit for bit in range(63) if not shared_mask >> bit & 1]
    originals = [rng.getrandbits(63) & ~shared_mask for _ in range(1500)]
    pairs = [
        (fp, fp ^ sum(1 << bit for bit in rng.sample(free_bits, 4))) for fp in originals
    ]
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(fp,) for pair in pairs for fp in pair]
    )
    tiles_by_fingerprint = defaultdict(set)
    tile_sizes = Counter()
    for tile, fp in collect_rows(assign_tiles(fingerprints_df, 4, tile_rows=16)):
        tiles_by_fingerprint[fp].add(tile)
        tile_sizes[tile] += 1
    assert all(
        tiles_by_fingerprint[left] & tiles_by_fingerprint[right]
        for left, right in pairs
    )
    assert tile_sizes.total() < 10 * 3000 and max(tile_sizes.values()) <= 32


def test_groups_transitive_matches_duplicates_and_edge_cases_with_split_buckets(spark):
    words = generate_text(0, 400).split()
    edit_chain = []
    for i in range(120):
        words[i * 3] = f"edit{i}"
        edit_chain.append((1000 - i, " ".join(words)))
    duplicates = [
        (i, generate_text(1).upper() if i % 2 else generate_text(1)) for i in range(40)
    ]
    rows = edit_chain + duplicates + EDGE_CASE_ROWS
    expected = reference_groups(rows)
    same_group_pairs = [
        (left[1], right[1])
        for left, right in combinations(expected, 2)
        if left[2] == right[2]
    ]
    assert any((left ^ right).bit_count() > 4 for left, right in same_group_pairs)
    actual = near_duplicate_groups(documents(spark, rows), tile_rows=3).collect()
    assert_rows(
        [
            (doc_id, signed_fp % 2**64, group_id)
            for doc_id, signed_fp, group_id in actual
        ],
        expected,
    )


def test_salting_and_graph_contraction_preserve_large_group(spark, at_scale):
    rows = [
        (doc_id, f"{generate_text(2, 900)} {generate_text(doc_id % 30, 2)}")
        for doc_id in range(300)
    ]
    result_df = near_duplicate_groups(documents(spark, rows)).drop("fingerprint")
    assert_rows(
        result_df,
        [(doc_id, group_id) for doc_id, _, group_id in reference_groups(rows)],
    )


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_on_sample_tables(spark):
    folder = data_folder("sf0.01")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(folder, "documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in reference_groups(rows)
    ]
    assert_rows(simhash_groups(spark, folder), expected)
