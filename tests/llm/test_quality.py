"""Test the quality classifier's components and its accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyline.llm.quality import (
    STATISTICS,
    FourierKernel,
    score_quality,
    text_statistics,
)
from tallyline.llm.queries import is_held_out, quality_scores
from tallyline.sources.tables import load_table
from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_id, documents, generate_text
from tests.support import (
    assert_rows,
    data_folder,
    make_df,
    read_table_rows,
    write_tables,
)

# Transformations that corrupt text to produce low-quality examples.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " ## "),
    lambda text: text[:12] * 40,
)
ROWS = [
    (
        i,
        (
            TEXT_CORRUPTIONS[i % 3](generate_text(i, 40 + i))
            if i % 4 == 0
            else generate_text(i, 40 + i)
        ),
    )
    for i in range(240)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(240) if doc_id % 5]


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


def test_text_statistics_match_known_values():
    stats = dict(
        zip(STATISTICS, text_statistics(pa.array(["x", "No no no | 12345.\n", ""]))[1])
    )
    smoothed_bytes, smoothed_words = 18 + 24, 5 + 4
    assert np.exp(stats["words"]) == pytest.approx(smoothed_words)
    per_byte = ("capitals", "digits", "sentence_marks", "symbols", "line_ends")
    assert [round(stats[name] ** 2 * smoothed_bytes) for name in per_byte] == [
        1,
        5,
        1,
        1,
        1,
    ]
    per_word = (
        "short_words",
        "symbol_words",
        "echoed_words",
        "repeated_words",
        "repeated_phrases",
    )
    assert [round(stats[name] ** 2 * smoothed_words) for name in per_word] == [
        4,
        1,
        1,
        1,
        0,
    ]


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierKernel.draw(np.zeros(3), bandwidths, 20_000, seed=0)(points)
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert np.allclose(
        features @ features.T - 1, np.exp(-squared_distances / 2), atol=0.03
    )


def test_scores_unlabelled_and_edge_case_rows_independently_of_partitioning(spark):
    docs_df = documents(spark, ROWS + EDGE_CASE_ROWS)
    labels_df = labels(
        spark, [*LABELS, *LABELS, (0, None), (5, 0), (5, 1), (None, 1), (7777, 0)]
    )
    baseline_df = score_quality(docs_df, labels_df).select(
        "doc_id", F.round("score", 6)
    )
    sharded_df = score_quality(docs_df.repartition(3), labels_df, share_rows=30)
    assert_rows(sharded_df.select("doc_id", F.round("score", 6)), baseline_df)
    scores = collect_by_id(sharded_df)
    assert sharded_df.count() == len(ROWS + EDGE_CASE_ROWS)
    assert all(
        (scores[doc_id]["score"] >= 0.5) == (doc_id % 4 > 0)
        for doc_id in range(0, 240, 5)
    )
    assert all(0 <= row["score"] <= 1 for row in scores.values())
    assert scores[9001]["score"] == scores[9002]["score"]


@pytest.mark.parametrize(
    "given, score", [([], 0.5), ([(1, 1)], 1.0), ([(0, 0), (4, 0)], 0.0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, given, score):
    scored_df = score_quality(documents(spark, ROWS[:8]), labels(spark, given))
    assert all(
        row.score == pytest.approx(score, abs=0.01) for row in scored_df.collect()
    )


def test_empty_input(spark):
    assert score_quality(documents(spark, []), labels(spark, LABELS)).isEmpty()


def test_query_is_accurate_on_held_out_labels_without_leakage(spark, tmp_path):
    folder = data_folder("sf0.01")
    scores = collect_by_id(quality_scores(spark, folder))
    held_out = [
        row
        for row in read_table_rows(folder, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    is_correct = [
        scores[row["doc_id"]]["predicted"] == row["quality"] for row in held_out
    ]
    assert np.mean(is_correct) > 0.97

    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    flipped_folder = write_tables(
        tmp_path,
        labels=load_table(spark, folder, "labels").withColumn("quality", flipped_label),
        documents=load_table(spark, folder, "documents").select("doc_id", "text"),
    )
    assert collect_by_id(quality_scores(spark, flipped_folder)) == scores
