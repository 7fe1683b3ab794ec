"""Test benchmark contamination detection against a brute-force containment reference."""

import random
import re

import pytest

from tallyline.llm.decontamination import find_contamination
from tallyline.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, data_folder, make_df, read_table_rows


def benchmark(spark, rows):
    return with_clashing_columns(make_df(spark, "item_id bigint, text string", rows))


def reference_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_leaks(docs, items, threshold=0.8):
    items = [(item_id, reference_shingles(text)) for item_id, text in set(items)]
    leaks = []
    for doc_id, text in docs:
        doc_shingles = reference_shingles(text)
        counts = [
            (item_id, len(shingles & doc_shingles), len(shingles))
            for item_id, shingles in items
            if shingles
        ]
        leaks += [
            (doc_id, *row, row[1] / row[2])
            for row in counts
            if row[1] / row[2] >= threshold
        ]
    return leaks


@pytest.mark.parametrize("threshold, index_bytes", [(0.8, 1 << 26), (0.5, 20_000)])
def test_detects_items_of_any_length_anywhere_in_long_documents(
    spark, threshold, index_bytes
):
    rng = random.Random(0)
    items = [
        (size, generate_text(-size, size))
        for size in (5, 6, 9, 14, 20, 21, 37, 70, 200, 900)
    ]
    docs = []
    for doc_id in range(1000, 1120):
        words = rng.choice(items)[1].split()
        leaked_words = words[: round(len(words) * rng.choice([0.5, 0.75, 0.85, 1]))]
        passage = rng.choice([" ", ",\n", " | "]).join(leaked_words).upper()
        prefix = generate_text(doc_id, rng.randrange(5000))
        suffix = generate_text(2 * doc_id, doc_id % 50)
        docs.append((doc_id, f"{prefix} {passage} {suffix}"))
    expected = reference_leaks(docs, items, threshold)
    assert len({row[1] for row in expected}) == len(items) and len(expected) < len(docs)
    options = {"min_containment": threshold, "index_bytes": index_bytes}
    result = find_contamination(
        documents(spark, docs), benchmark(spark, items), **options
    )
    assert_rows(result, expected)


def test_detects_items_with_non_contiguous_shingles(spark):
    items = [(key, generate_text(key, 21)) for key in range(30)]
    docs = [
        (
            key,
            " ".join(
                f"{' '.join(shingle)} {generate_text(str(shingle), 200)}"
                for shingle in reference_shingles(text)
            ),
        )
        for key, text in items
    ]
    result = find_contamination(documents(spark, docs), benchmark(spark, items))
    assert_rows(result.select("doc_id", "item_id"), [(key, key) for key in range(30)])


def test_threshold_is_inclusive_and_counts_distinct_shingles(spark):
    items = [(1, "a b c d e f g h i"), (2, "la " * 40)]
    docs = [(1, "a b c d e f g h"), (2, "a b c d e f g " * 9), (3, "oh la la la la la")]
    result = find_contamination(documents(spark, docs), benchmark(spark, items))
    assert_rows(result, [(1, 1, 4, 5, 0.8), (3, 2, 1, 1, 1.0)])


def test_handles_edge_case_rows(spark):
    items = [(1, None), (2, "?!"), (3, "éA!"), (4, "ba"), (None, generate_text(9009))]
    items += [(5, generate_text(9008))] * 2 + [(6, generate_text(9007, 150_000)[-200:])]
    result = find_contamination(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, items)
    )
    expected = [(9004, 3), (None, None), (9008, 5), (9008, 5), (9007, 6)]
    assert_rows(result.select("doc_id", "item_id"), expected)


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, "a")])]
)
def test_empty_input_returns_no_rows(spark, docs, items):
    assert find_contamination(documents(spark, docs), benchmark(spark, items)).isEmpty()


def test_query_matches_reference_on_sample_tables(spark):
    folder = data_folder("sf0.01")
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(folder, "documents")
    ]
    items = [
        (row["item_id"], row["text"]) for row in read_table_rows(folder, "benchmark")
    ]
    assert_rows(benchmark_leaks(spark, folder), reference_leaks(docs, items))
