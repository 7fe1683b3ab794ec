"""A small neural network that predicts a word from its left and right context.

The context embeddings are concatenated and passed through one tanh layer. The output is a
hierarchical softmax: a binary tree selects a class of words of similar frequency (Morin and Bengio,
2005), and a softmax selects the word within it. The result is exactly normalised, but needs only a
few dozen outputs per word instead of the whole vocabulary.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_CLASSES = 96
# Small enough for a batch's activations to fit in the CPU cache.
_BATCH_EXAMPLES = 1024
_INITIAL_SCALE = 0.1
_ADAGRAD_INITIAL_ACCUMULATOR = 1.0


class Layers(NamedTuple):
    """Per-layer views of a flat weight vector. A weight matrix's last column holds its biases."""

    embeddings: np.ndarray
    hidden: np.ndarray
    forks: np.ndarray
    words: np.ndarray


class WordClass(NamedTuple):
    """A range of word ids and its path in the class tree.

    ``forks`` holds the internal nodes on the path, and ``turns`` is a column vector of the
    direction taken at each: 1 for right and -1 for left.
    """

    members: slice
    forks: np.ndarray
    turns: np.ndarray


class WindowNetwork:
    """Network architecture for word ids ordered by descending ``counts``; it stores no weights.

    An example is a row of ``2 * window + 1`` word ids with the target word in the middle.
    ``len(counts)`` is the padding id for positions outside the text.
    """

    def __init__(self, counts: np.ndarray, window: int, embedding: int, hidden: int):
        self.window, self.edge = window, len(counts)
        self._counts = counts.astype(np.float64)
        cumulative_mass = np.cumulative_sum(np.sqrt(self._counts), include_initial=True)
        bins = (cumulative_mass[:-1] / cumulative_mass[-1] * _CLASSES).astype(np.uint8)
        _, class_starts, class_ids = np.unique(
            bins, return_index=True, return_inverse=True
        )
        self._class_of = class_ids.astype(np.uint8)
        self._classes = [
            WordClass(slice(*bounds), *_tree_path_to_class(class_id, len(class_starts)))
            for class_id, bounds in enumerate(
                pairwise([*class_starts.tolist(), len(counts)])
            )
        ]
        self._shapes = [
            (len(counts) + 1, embedding),
            (hidden, 2 * window * embedding + 1),
            (len(class_starts), hidden + 1),
            (len(counts), hidden + 1),
        ]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return initial weights that predict the unigram distribution."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        layers = self._layers(weights)
        layers.embeddings[:] = rng.normal(0, _INITIAL_SCALE, layers.embeddings.shape)
        layers.hidden[:, :-1] = rng.normal(
            0, _INITIAL_SCALE, layers.hidden[:, :-1].shape
        )
        branch_counts = np.zeros((2, len(layers.forks)))
        for members, nodes, signs in self._classes:
            branch_counts[(signs[:, 0] > 0).astype(int), nodes] += self._counts[
                members
            ].sum()
        layers.forks[1:, -1] = np.log(branch_counts[1, 1:] / branch_counts[0, 1:])
        layers.words[:, -1] = np.log(self._counts)
        return weights

    def log_probabilities(
        self, weights: np.ndarray, examples: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each target word's probability, given its context."""
        layers = self._layers(weights)
        log_probs = np.empty(len(examples))
        order, targets, contexts, batches = self._by_class(examples)
        for (members, nodes, signs), batch in batches:
            _, state = _encode(layers, contexts[batch])
            _, word_log_probs = _softmax(
                layers.words[members], state, targets[batch] - members.start
            )
            branch_log_probs = _log_sigmoid(layers.forks[nodes] * signs @ state)
            log_probs[order[batch]] = branch_log_probs.sum(axis=0) + word_log_probs
        return log_probs

    def gradient(self, weights: np.ndarray, examples: np.ndarray) -> np.ndarray:
        """Compute the gradient of the summed negative log-likelihood by backpropagation."""
        gradient = np.zeros_like(weights)
        layers = self._layers(weights)
        grads = self._layers(gradient)
        _, targets, contexts, batches = self._by_class(examples)
        inputs, state = _encode(layers, contexts)
        state_grad = np.empty_like(state)
        for (members, nodes, signs), batch in batches:
            batch_state = state[:, batch]
            labels = targets[batch] - members.start
            path_weights = layers.forks[nodes] * signs
            word_weights = layers.words[members]
            branch_errors = 0.5 - 0.5 * np.tanh(path_weights @ batch_state / 2)
            word_errors, _ = _softmax(word_weights, batch_state, labels)
            word_errors /= word_errors.sum(axis=0)
            word_errors[labels, np.arange(len(labels))] -= 1
            grads.forks[nodes] -= signs * (branch_errors @ batch_state.T)
            grads.words[members] += word_errors @ batch_state.T
            state_grad[:, batch] = (
                word_weights.T @ word_errors - path_weights.T @ branch_errors
            )
        preact_grad = (state_grad * (1 - state * state))[:-1]
        grads.hidden[:, :-1], grads.hidden[:, -1] = (
            preact_grad @ inputs,
            preact_grad.sum(axis=1),
        )
        input_grad = layers.hidden[:, :-1].T @ preact_grad
        context_grads = input_grad.reshape(2 * self.window, -1, len(targets))
        context_ids = contexts.T.ravel().astype(np.intp)
        for dim in range(layers.embeddings.shape[1]):
            dim_grads = context_grads[:, dim].ravel()
            grads.embeddings[:, dim] = np.bincount(
                context_ids, dim_grads, len(layers.embeddings)
            )
        return gradient

    def train(
        self,
        weights: np.ndarray,
        examples: np.ndarray,
        batch_size: int,
        learning_rate: float,
    ) -> np.ndarray:
        """Return new weights after one AdaGrad epoch over the examples, without shuffling."""
        weights, accumulator = weights.copy(), np.full_like(
            weights, _ADAGRAD_INITIAL_ACCUMULATOR
        )
        for start in range(0, len(examples), batch_size):
            gradient = self.gradient(weights, examples[start : start + batch_size])
            accumulator += gradient * gradient
            gradient *= learning_rate
            gradient /= np.sqrt(accumulator)
            weights -= gradient
        return weights

    def _layers(self, weights: np.ndarray) -> Layers:
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in self._shapes[:-1]])
        )
        return Layers(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )

    def _by_class(
        self, examples: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
        """Sort examples by class; return the sort order, targets, contexts and class batches."""
        class_ids = self._class_of.take(examples[:, self.window])
        order = np.argsort(class_ids, kind="stable")
        bounds = np.cumulative_sum(
            np.bincount(class_ids), include_initial=True
        ).tolist()
        batches = [
            (word_class, slice(start, min(start + _BATCH_EXAMPLES, class_end)))
            for word_class, (class_start, class_end) in zip(
                self._classes, pairwise(bounds)
            )
            for start in range(class_start, class_end, _BATCH_EXAMPLES)
        ]
        examples = examples.take(order, axis=0)
        context_cols = np.delete(np.arange(examples.shape[1]), self.window)
        return (
            order,
            examples[:, self.window].astype(np.intp),
            examples.take(context_cols, axis=1),
            batches,
        )


def _tree_path_to_class(
    class_id: int, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes visited in a binary search for a class, and the direction taken at each."""
    nodes, low, high = [], 0, num_classes
    while high - low > 1:
        nodes.append((low + high) // 2)
        low, high = (nodes[-1], high) if class_id >= nodes[-1] else (low, nodes[-1])
    nodes = np.array(nodes, np.intp)
    return nodes, np.where(class_id >= nodes[:, None], 1, -1).astype(np.float32)


def _log_sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.minimum(margins, 0) - np.log(1 + np.exp(-np.abs(margins)))


def _encode(layers: Layers, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated embeddings (a row per example) and hidden states (a column per example).

    Each hidden state ends in a constant 1 for the bias term.
    """
    inputs = layers.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
    state = np.ones((len(layers.hidden) + 1, len(contexts)), inputs.dtype)
    np.tanh(layers.hidden[:, :-1] @ inputs.T + layers.hidden[:, -1:], out=state[:-1])
    return inputs, state


def _softmax(
    weights: np.ndarray, state: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return unnormalised probabilities (a column per example) and each label's log-probability."""
    logits = weights @ state
    logits -= logits.max(axis=0)
    label_logits = logits.take(labels * state.shape[1] + np.arange(state.shape[1]))
    exp_logits = np.exp(logits, out=logits)
    return exp_logits, label_logits - np.log(exp_logits.sum(axis=0))
