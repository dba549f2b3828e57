"""Toxicity scoring with FTRL-proximal logistic regression (McMahan et al., 2013).

The features are hashed words, word stems, bigrams and skip-grams. Per-feature learning rates let
the model learn a rare insult from a few examples, and the L1 penalty keeps all but a few hundred
weights at exactly zero. The model is therefore small enough to broadcast, and scoring needs no
shuffle.

Training runs online within each partition of the examples. After each epoch the partition states
are averaged and broadcast again (iterative parameter mixing; McDonald et al., 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from vanehouse.llm.arrays import (
    iter_blocks,
    distinct_per_list,
    mix64,
    concat_ranges,
    reduce_lists,
)
from vanehouse.llm.examples import sample_labelled_texts, sum_over_partitions
from vanehouse.llm.words import SPLIT_AT_PUNCTUATION, Words

# Unigrams hash into the first half of the slots and word pairs into the second; the bias is last.
_HALF_BITS = 19
_BIAS_SLOT = 2 << _HALF_BITS

_STEM_BYTES = (4, 5)
_PAIR_DISTANCES = (1, 2, 3)
# Most word pairs occur only once in a corpus, so down-weight them to avoid overfitting.
_PAIR_VALUE = 0.25
_MAX_NORM = 10.0
_SHARD_SIZE = 6_250


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL with the per-coordinate learning rate ``alpha / (beta + sqrt(sum(gradient ** 2)))``.

    The state has two rows: each slot's adjusted sum of gradients and its sum of squared gradients.
    """

    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 1.0
    l2: float = 0.01

    def weights(self, grad_sums: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        """Compute the weights from the state. They are zero wherever ``abs(grad_sums) <= l1``."""
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, slots: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place with one example."""
        grad_sums = state[0][slots]
        sq_grad_sums = state[1][slots]
        weights = self.weights(grad_sums, sq_grad_sums)
        gradients = (_sigmoid(weights @ values) - label) * values
        new_sq_grad_sums = sq_grad_sums + gradients**2
        sigma = (np.sqrt(new_sq_grad_sums) - np.sqrt(sq_grad_sums)) / self.alpha
        state[0][slots], state[1][slots] = (
            grad_sums + gradients - sigma * weights,
            new_sq_grad_sums,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: the non-zero weights, their hash slots, and the bias."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that the whole text is toxic. Texts with no words use only the bias.

        All rows are preserved, including duplicates and null texts. Only ``output_col`` changes.
        """
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(
            (self.slots, self.weights)
        )
        bias = self.bias

        @arrow_udf("double")
        def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            dense_weights = np.zeros(_BIAS_SLOT, np.float32)
            np.put(dense_weights, *broadcast_weights.value)
            for texts in iter_blocks(batches, 1 << 20):
                slots, values, offsets = features(texts)
                margins = reduce_lists(np.add, dense_weights[slots] * values, offsets)
                yield pa.array(_sigmoid(margins.astype(float) + bias))

        return documents.withColumn(output_col, predict_toxicity("text"))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    optimiser: FtrlOptimiser = FtrlOptimiser(),
    epochs: int = 4,
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Train on the ``doc_id`` and ``label`` (1: toxic) in ``labels``; see ``sample_labelled_texts``.

    ``max_examples`` caps the training sample size. With no examples, every text scores 0.25.
    """
    examples = sample_labelled_texts(documents, labels, max_examples, _SHARD_SIZE)
    state = np.zeros((2, _BIAS_SLOT + 1), np.float32)
    for _ in range(epochs):
        state = _train_epoch(examples, state, optimiser)
    weights = optimiser.weights(*state)
    slots = np.flatnonzero(weights[:_BIAS_SLOT])
    bias = float(weights[_BIAS_SLOT]) if state.any() else -math.log(3)
    return ToxicityModel(slots, weights[slots], bias)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct feature slots, their values, and per-text offsets into both."""
    words = Words(texts, SPLIT_AT_PUNCTUATION)
    words_remaining = -concat_ranges(-words.counts, words.counts)
    unigrams = [
        words.hashes,
        *(mix64(words.stems(n) + np.uint64(n)) for n in _STEM_BYTES),
    ]
    pairs = [
        words.hashes * np.uint64(2 * step + 1)
        + np.roll(words.hashes, -step) * (words_remaining > step)
        for step in _PAIR_DISTANCES
    ]
    slot_matrix = np.empty((len(words.hashes), len(unigrams) + len(pairs)), np.int32)
    for column, hashes in enumerate(unigrams + pairs):
        slot_matrix[:, column] = hashes >> np.uint64(64 - _HALF_BITS)
    slot_matrix[:, len(unigrams) :] += 1 << _HALF_BITS

    slots, offsets, counts = distinct_per_list(
        slot_matrix.ravel(), words.offsets * slot_matrix.shape[1]
    )
    sublinear_tf = 1 + np.log(counts.astype(np.float32))
    values = np.where(slots < 1 << _HALF_BITS, sublinear_tf, np.float32(_PAIR_VALUE))
    norms = np.sqrt(reduce_lists(np.add, values**2, offsets))
    values /= np.repeat(np.maximum(norms / _MAX_NORM, 1), np.diff(offsets))
    return slots, values, offsets


def _train_epoch(
    examples: DataFrame, state: np.ndarray, optimiser: FtrlOptimiser
) -> np.ndarray:
    """Train on each partition starting from ``state``, and average the resulting states."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_state = broadcast_state.value.copy()
        for block in iter_blocks(batches, 1 << 20):
            slots, values, offsets = features(block["text"])
            for row, label in enumerate(block["label"].to_pylist()):
                row_slice = slice(offsets[row], offsets[row + 1])
                values_with_bias = np.append(values[row_slice], np.float32(1))
                optimiser.learn(
                    local_state,
                    np.append(slots[row_slice], _BIAS_SLOT),
                    values_with_bias,
                    label,
                )
        return local_state

    state_sum, n_partitions = sum_over_partitions(
        examples, train_partition, np.zeros_like(state)
    )
    broadcast_state.destroy()
    return state_sum / max(n_partitions, 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
