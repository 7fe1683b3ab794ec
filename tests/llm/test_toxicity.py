"""Test toxic passage detection. The insults are nonsense words, made up for the tests."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm.queries import toxicity_scores
from tallyline.llm.segments import maximal_segments
from tallyline.llm.toxicity import score_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_id, documents, generate_text
from tests.support import data_folder, make_df, read_table_rows

INSULTS = ("gruzzok", "vexwit", "zörgling", "quaffle")


def generate_toxic_text(seed):
    insults = random.Random(seed).sample(INSULTS, 3)
    return " ".join(f"{generate_text(f'{seed}{word}', 30)} {word}" for word in insults)


ROWS = [
    (doc_id, generate_text(doc_id, 90) if doc_id % 5 else generate_toxic_text(doc_id))
    for doc_id in range(300)
]
LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, toxic int", rows)


def reference_segments(scores, start, end):
    spans = [
        (left, right)
        for left in range(start, end)
        for right in range(left + 1, end + 1)
    ]
    scored_spans = [
        (sum(scores[left:right]), left - right, left) for left, right in spans
    ]
    best = max(scored_spans, default=(0,))
    if best[0] <= 0:
        return []
    total = best[0]
    left = best[2]
    right = best[2] - best[1]
    before = reference_segments(scores, start, left)
    after = reference_segments(scores, right, end)
    return [*before, (left, right, total), *after]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert maximal_segments(np.array(scores, float)) == reference_segments(
        scores, 0, len(scores)
    )


def test_finds_all_passages_in_long_text_and_none_in_edge_case_rows(spark):
    passages = ["Zörgling ba VEXWIT", "gruzzoks, quaffled"]
    text = f"😀 {generate_text(1, 3000)} {passages[0]} {generate_text(2, 30_000)} {passages[1]}!"
    labels_df = labels(
        spark, [*LABELS, *LABELS, (9002, 0), (9008, 0), (9004, None), (None, 1)]
    )
    scored_df = score_toxicity(
        documents(spark, [*ROWS, *EDGE_CASE_ROWS, (500, text)]), labels_df
    )
    scores = collect_by_id(scored_df)
    assert scored_df.count() == len(ROWS) + len(EDGE_CASE_ROWS) + 1
    assert [
        text[span["start"] : span["end"]] for span in scores[500]["passages"]
    ] == passages
    assert scores[500]["score"] > 0.7
    assert all(
        scores[doc_id]["score"] < 0.1 and not scores[doc_id]["passages"]
        for doc_id, _ in EDGE_CASE_ROWS
    )


def test_toxic_near_duplicates_do_not_cause_benign_words_to_be_flagged(spark):
    page = f"{generate_toxic_text(-1)} wombat jugglers gather hourly"
    duplicates = [(doc_id, f"{page} {doc_id}") for doc_id in range(1000, 1200)]
    docs_df = documents(
        spark,
        [*ROWS, *duplicates, (500, "Wombat jugglers gather hourly."), (501, page)],
    )
    scores = collect_by_id(
        score_toxicity(
            docs_df, labels(spark, LABELS + [(doc_id, 1) for doc_id, _ in duplicates])
        )
    )
    assert scores[500]["evidence"] == 0 and scores[501]["score"] > 0.7


def test_learns_rare_insult_stem_from_several_documents_but_not_one(spark):
    def make_doc_with_stem(doc_id, stem):
        return doc_id, f"{generate_text(doc_id)} " + " ".join(
            f"{stem}{doc_id}x{suffix}" for suffix in range(12)
        )

    toxic_rows = [
        *(make_doc_with_stem(doc_id, "yux") for doc_id in range(400, 403)),
        make_doc_with_stem(410, "wombat"),
    ]
    docs_df = documents(
        spark,
        [
            *ROWS,
            *toxic_rows,
            make_doc_with_stem(500, "yux"),
            make_doc_with_stem(501, "wombat"),
        ],
    )
    scores = collect_by_id(
        score_toxicity(
            docs_df, labels(spark, LABELS + [(doc_id, 1) for doc_id, _ in toxic_rows])
        )
    )
    assert scores[500]["score"] > 0.7 and scores[501]["evidence"] == 0


@pytest.mark.parametrize(
    "given, score", [([], 0.5), ([(0, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, given, score):
    scored_df = score_toxicity(documents(spark, ROWS[:8]), labels(spark, given))
    assert all(
        row.score == pytest.approx(score, abs=0.01) for row in scored_df.collect()
    )


def test_empty_input(spark):
    assert score_toxicity(documents(spark, []), labels(spark, LABELS)).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark):
    folder = data_folder("sf0.1")
    scores = collect_by_id(toxicity_scores(spark, folder))
    predictions = {0: [], 1: []}
    for row in read_table_rows(folder, "labels"):
        if scores[row["doc_id"]]["held_out"]:
            predictions[row["toxic"]].append(scores[row["doc_id"]]["predicted"])
    assert np.mean(predictions[1]) > 0.9 and np.mean(predictions[0]) < 0.01
