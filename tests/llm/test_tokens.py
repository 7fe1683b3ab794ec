"""Test the executor-side helpers against pure-Python references."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyline.llm.arrays import HashIndex, chunks, mix64
from tallyline.llm.calibration import fit_isotonic
from tallyline.llm.tasks import sum_over_shards
from tallyline.llm.tokens import (
    tokenize_words,
    hash_shingles,
    tokenize_whitespace,
    count_values_per_text,
)
from tests.support import make_df

TEXTS = st.lists(
    st.text(st.sampled_from("aaAb1é😀 \n.-“\u00a0"), max_size=60), max_size=6
)
hypothesis_settings = settings(deadline=None, database=None)


def split_by_offsets(values, offsets):
    return [list(values[start:end]) for start, end in pairwise(offsets)]


def decode_tokens(tokens):
    return [
        tokens.data[start:end].decode()
        for start, end in zip(tokens.starts, tokens.ends)
    ]


def assert_one_to_one(values, hashes):
    assert (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@hypothesis_settings
@given(TEXTS)
def test_tokenizers_match_regex_reference(texts):
    column = pa.array(["left out", *texts])[1:]
    tokens = tokenize_whitespace(column)
    words = tokenize_words(column)
    assert split_by_offsets(decode_tokens(tokens), tokens.offsets) == [
        re.findall("[^ \n]+", doc) for doc in texts
    ]
    assert_one_to_one(decode_tokens(tokens), tokens.hashes().tolist())
    for index, text in enumerate(texts):
        spans = [match.span() for match in re.finditer("[aAb1é😀]+", text)]
        assert list(zip(*words.code_points(index))) == spans


@hypothesis_settings
@given(TEXTS, st.integers(1, 5))
def test_shingles_do_not_cross_document_boundaries(texts, width):
    words = tokenize_words(pa.array(texts, pa.string()))
    expected = [
        [
            tuple(doc_words[i : i + width])
            for i in range(max(len(doc_words) - width + 1, bool(doc_words)))
        ]
        for doc_words in split_by_offsets(decode_tokens(words), words.offsets)
    ]
    hashes, offsets = hash_shingles(words.hashes(), words.offsets, width)
    assert_one_to_one(sum(expected, []), hashes.tolist())
    _, counts, offsets = count_values_per_text(hashes, offsets)
    assert [sorted(doc_counts) for doc_counts in split_by_offsets(counts, offsets)] == [
        sorted(Counter(doc_shingles).values()) for doc_shingles in expected
    ]


def test_hash_index_finds_only_indexed_hashes():
    hashes = np.append(mix64(np.arange(5000, dtype=np.uint64)), ~np.uint64(0))
    assert HashIndex(hashes[:3000]).find(hashes).tolist() == [
        *range(3000),
        *[-1] * 2001,
    ]
    assert set(HashIndex(hashes[:0]).find(hashes)) == {-1}


def test_chunks_respect_size_limit_or_hold_one_element():
    bounds = [
        (chunk.start, chunk.stop) for chunk in chunks(np.array([2, 3, 9, 1, 1]), 5)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 5)]


def test_sums_shards_with_multilevel_aggregation(spark):
    def compute_partial_sum(shard):
        return np.arange(20_000) * shard["id"].to_numpy().sum()

    df = spark.range(200).withColumn("share", col("id") % 70)
    assert np.array_equal(
        sum_over_shards(df, 70, compute_partial_sum),
        np.arange(20_000) * sum(range(200)),
    )


def test_isotonic_regression_pools_adjacent_violators(spark):
    rows = list(zip(map(float, range(6)), [0, 1, 0, 0, 1, 1]))
    calibration = fit_isotonic(make_df(spark, "raw double, label int", rows))
    fitted = calibration(np.arange(6.0))
    assert np.allclose(fitted, [0, 1 / 3, 1 / 3, 1 / 3, 1, 1], atol=0.002)
    assert (np.diff(fitted) > 0).all()
