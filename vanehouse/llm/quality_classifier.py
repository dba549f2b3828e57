"""Document quality scoring using kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces the
fit to a small linear system: each partition computes a partial sum of the normal equations.
Isotonic regression then calibrates ridge scores into probabilities. To avoid label leakage, it is
fitted on leave-one-out scores, which ridge regression provides in closed form.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    stddev_pop,
    zeroifnull,
)

from vanehouse.llm.arrays import (
    iter_blocks,
    distinct_per_list,
    from_flat,
    reduce_lists,
    to_bytes,
    to_flat,
)
from vanehouse.llm.examples import sample_labelled_texts, sum_over_partitions
from vanehouse.llm.words import Words
from vanehouse.session import checkpoint_dataframe

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&|<>{}[]~^\\",
    "line_breaks": "\n",
}
STATISTICS = (
    "log_words",
    "log_word_length",
    "top_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_shingles",
    *_CHARACTER_CLASSES,
)

_SHARD_SIZE = 6_250
_CALIBRATION_BINS = 1_000
# Clip statistics at this many standard deviations, so that an outlier is scored like the most
# extreme training examples instead of being equally far from all of them.
_MAX_Z_SCORE = 4.0
_MIN_STDDEV = 0.05


def statistics(texts: pa.Array) -> np.ndarray:
    """Compute ``STATISTICS`` for each text. Ratios are square-rooted to stabilise variance."""
    words = Words(texts)
    n_words = np.maximum(words.counts, 1)
    _, vocab_offsets, counts = distinct_per_list(words.hashes, words.offsets)
    ratios = [
        reduce_lists(np.maximum, counts - 1, vocab_offsets) / n_words,
        (words.counts - np.diff(vocab_offsets)) / n_words,
    ]
    for size in (2, 5):
        hashes, offsets = words.shingles(size)
        ratios.append(
            np.diff(offsets - distinct_per_list(hashes, offsets)[1]) / n_words
        )

    data, offsets = to_bytes(texts)
    histograms = np.array(
        [np.bincount(d, minlength=256) for d in np.split(data, offsets[1:-1])]
    )
    n_bytes = np.maximum(np.diff(offsets), 1)
    for chars in _CHARACTER_CLASSES.values():
        ratios.append(histograms[:, list(chars.encode())].sum(axis=1) / n_bytes)

    word_length = reduce_lists(np.add, words.lengths, words.offsets) / n_words
    return np.column_stack(
        [np.log1p(words.counts), np.log1p(word_length), *np.sqrt(ratios)]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner products approximate a Gaussian kernel of standardised statistics."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (stats - self.means) / self.deviations, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over ``features``, and the points of the calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that each full text is high quality as ``output_col``.

        All statistics are 0 for an empty text. All rows are preserved, including duplicates and
        null texts, and no other column is modified.
        """

        @arrow_udf("double")
        def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_blocks(batches):
                scores = self.features(statistics(texts)) @ self.weights
                yield pa.array(
                    np.interp(scores, self.ridge_scores, self.probabilities).clip(0, 1)
                )

        return documents.withColumn(output_col, predict_quality("text"))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 192,
    bandwidth: float = 5.0,
    penalty: float = 0.05,
    max_examples: int = 200_000,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model using the ``doc_id`` and ``label`` (1 = good) columns of ``labels``.

    ``bandwidth`` is the kernel width in standard deviations. ``max_examples`` caps the training
    sample; see ``sample_labelled_texts``. With no training examples, every text scores 0.5.
    """
    texts = sample_labelled_texts(documents, labels, max_examples, _SHARD_SIZE)
    examples = checkpoint_dataframe(
        texts.mapInArrow(_compute_statistics, "statistics array<double>, label double")
    )
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    prior, means, stddevs = examples.agg(
        coalesce(avg("label"), lit(0.5)),
        array(*(zeroifnull(avg(column)) for column in columns)),
        array(*(greatest(stddev_pop(column), lit(_MIN_STDDEV)) for column in columns)),
    ).first()
    draws = np.random.default_rng(seed).standard_normal(
        (len(STATISTICS), n_frequencies)
    )
    features = FourierFeatures(np.array(means), np.array(stddevs), draws / bandwidth)

    gram, moments = _normal_equations(examples, features, prior)
    inverse = np.linalg.inv(gram + penalty * np.eye(len(gram)))
    weights = inverse @ moments
    curve = fit_isotonic(
        _leave_one_out_scores(examples, features, prior, inverse, weights)
    )
    return QualityModel(features, weights, *np.array(curve or [(0.0, prior)]).T)


def fit_isotonic(bins: Iterable[tuple[float, float, int]]) -> list[tuple[float, float]]:
    """Run pool adjacent violators on (score, label sum, count) bins and return the curve points."""
    pools = []
    for score, total, count in sorted(bins):
        min_score = score
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            min_score, _, pooled_total, pooled_count = pools.pop()
            total, count = total + pooled_total, count + pooled_count
        pools.append((min_score, score, total, count))
    return sorted(
        {(bound, total / count) for *bounds, total, count in pools for bound in bounds}
    )


def _compute_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        stats = statistics(block["text"])
        stats_array = from_flat(
            stats.ravel(), np.arange(len(stats) + 1) * len(STATISTICS)
        )
        yield pa.record_batch({"statistics": stats_array, "label": block["label"]})


def _build_design_matrix(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    stats = to_flat(batch["statistics"])[0].reshape(-1, len(STATISTICS))
    return features(stats), batch["label"].to_numpy()


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute X'X and X'y across all partitions, where y is the label minus ``prior``."""
    n_features = 2 * features.frequencies.shape[1]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        partial_sum = np.zeros((n_features, n_features + 1))
        for batch in batches:
            design, labels = _build_design_matrix(batch, features)
            partial_sum += design.T @ np.column_stack([design, labels - prior])
        return partial_sum

    total, _ = sum_over_partitions(
        examples, sum_partition, np.zeros((n_features, n_features + 1))
    )
    return total[:, :-1], total[:, -1]


def _leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    prior: float,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Bin examples by leave-one-out score and return (score, label sum, count) for each bin."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design, labels = _build_design_matrix(batch, features)
            leverage = ((design @ inverse) * design).sum(axis=1)
            scores = (design @ weights - leverage * (labels - prior)) / (1 - leverage)
            binned = (
                np.round(scores.clip(-1, 1) * _CALIBRATION_BINS) / _CALIBRATION_BINS
            )
            yield pa.record_batch({"score": binned, "label": labels})

    scored = examples.mapInArrow(score_batches, "score double, label double")
    return scored.groupBy("score").agg(F.sum("label"), F.count("*")).collect()
