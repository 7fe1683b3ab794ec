"""Test the masked language model's numerical correctness and training results."""

import math
import random

import numpy as np
import pytest

from tallyline.llm.pseudo_likelihood import score_documents, train_masked_model
from tallyline.llm.queries import language_model_scores
from tallyline.llm.window_network import WindowNetwork
from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_id, documents
from tests.support import data_folder

NETWORK = WindowNetwork(np.arange(400, 0, -1), window=2, embedding=3, hidden=4)
RNG = np.random.default_rng(0)
WEIGHTS = RNG.normal(NETWORK.initial_weights(seed=0), 0.3)


def generate_consecutive_runs(seed, num_runs=40):
    """Generate runs of five consecutive numbers, so either neighbour in a run predicts a token."""
    starts = random.Random(seed).choices(range(0, 40, 5), k=num_runs)
    return " ".join(f"n{start + offset}" for start in starts for offset in range(5))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, generate_consecutive_runs(doc_id)) for doc_id in range(400)] + [
        (400, "once twice twice")
    ]
    return train_masked_model(
        documents(spark, rows), common_words=40, share_examples=1500
    )


def test_vocabulary_probabilities_sum_to_one():
    examples = np.tile([5, NETWORK.edge, 0, 399, 7], (400, 1))
    examples[:, 2] = np.arange(400)
    assert np.exp(NETWORK.log_probabilities(WEIGHTS, examples)).sum() == pytest.approx(
        1
    )


def test_gradient_matches_finite_differences():
    examples = RNG.integers(400, size=(300, 5))
    gradient = NETWORK.gradient(WEIGHTS, examples)
    for step in RNG.normal(0, 1e-6, (5, len(WEIGHTS))):
        log_prob_minus = NETWORK.log_probabilities(WEIGHTS - step, examples).sum()
        log_prob_plus = NETWORK.log_probabilities(WEIGHTS + step, examples).sum()
        assert gradient @ step == pytest.approx(
            (log_prob_minus - log_prob_plus) / 2, rel=1e-4
        )


def test_shuffling_unseen_text_increases_perplexity(spark, model):
    words = generate_consecutive_runs(999).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    scores = collect_by_id(score_documents(documents(spark, rows), model))
    assert scores[1]["pseudo_perplexity"] < 2 and scores[2]["pseudo_perplexity"] > 40


def test_log_likelihood_sums_all_tokens_and_scores_rare_tokens_by_frequency(
    spark, model
):
    common_tokens = [f"n{number}" for number in range(40)]
    texts = [
        "once",
        "twice",
        *common_tokens,
        "never",
        "never " * 20_000,
        "never " * 20_001,
    ]
    scores = collect_by_id(score_documents(documents(spark, enumerate(texts)), model))
    log_probs = [scores[doc_id]["log_likelihood"] for doc_id in range(len(texts))]
    assert sum(map(math.exp, log_probs[:43])) == pytest.approx(1, abs=1e-5)
    assert log_probs[1] - log_probs[0] == pytest.approx(math.log(2), abs=1e-5)
    [interior_log_prob] = model.network.log_probabilities(
        model.weights, np.zeros((1, 5), int)
    )
    assert log_probs[-1] - log_probs[-2] == pytest.approx(
        interior_log_prob - math.log(model.rare_tokens), abs=0.01
    )


def test_trains_on_and_scores_edge_case_rows(spark, at_scale):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scored_df = score_documents(
        docs_df, train_masked_model(docs_df, common_words=200, syncs=1)
    )
    scores = collect_by_id(scored_df)
    assert scored_df.count() == len(EDGE_CASE_ROWS)
    for doc_id in (9001, 9002, 9003):
        assert list(scores.pop(doc_id).values()) == [doc_id, 0, 0.0, None]
    assert all(1 < row["pseudo_perplexity"] < math.inf for row in scores.values())
    assert scores[9007]["tokens"] == 150_000 + math.ceil(150_000 / 9)


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert score_documents(docs_df, train_masked_model(docs_df)).isEmpty()


def test_query_on_sample_tables(spark):
    scores = language_model_scores(spark, data_folder("sf0.001")).collect()
    assert len(scores) == 200 and all(
        -math.inf < row.log_likelihood < 0 for row in scores
    )
