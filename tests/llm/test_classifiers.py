"""Tests for the toxicity and quality classifiers: held-out accuracy, components and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id, xxhash64

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    corpus,
    conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, values
from vanehouse.llm import queries
from vanehouse.llm.examples import sample_labelled_texts
from vanehouse.llm.quality_classifier import (
    STATISTICS,
    FourierFeatures,
    fit_quality,
    fit_isotonic,
    statistics,
)
from vanehouse.llm.toxicity import features, fit_toxicity


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [
        (queries.toxicity_scores, "toxic", 0.8),
        (queries.quality_scores, "quality", 0.99),
    ],
)
def test_held_out_recall_and_false_positive_rate(
    spark, given_tables, query, label, least_recall
):
    sf_dir = str(given_tables / "sf0.1")
    labels_df = queries.read_table(spark, sf_dir, "labels")
    held_out_df = query(spark, sf_dir).where("held_out").join(labels_df, "doc_id")
    positive_rates = dict(held_out_df.groupBy(label).avg("predicted").collect())
    assert positive_rates[1] >= least_recall and positive_rates[0] <= 0.01


def test_toxicity_model_learns_skip_gram_of_harmless_words(spark):
    # Synthetic data: both classes use the same two words, and only their distance differs.
    text_gen = RandomTextGenerator()
    toxic = [
        f"{text_gen.text(9)} you {text_gen.text(1)} turnip {text_gen.text(9)}"
        for _ in range(320)
    ]
    harmless = [
        f"{text_gen.text(5)} turnip {text_gen.text(9)} you {text_gen.text(5)}"
        for _ in range(320)
    ]
    documents = corpus(
        spark, [text for pair in zip(harmless, toxic, strict=True) for text in pair]
    )
    model = fit_toxicity(
        documents, create_labels_df(spark, ((i, i % 2) for i in range(600)))
    )
    held_out_df = model.score(documents.where("doc_id >= 600"))
    assert all(
        (row.score > 0.5) == (row.doc_id % 2 == 1) for row in held_out_df.collect()
    )
    assert len(model.weights) < 1_000


@pytest.mark.parametrize(
    ("fit", "untrained"), [(fit_toxicity, 0.25), (fit_quality, 0.5)]
)
def test_edge_case_texts_are_scored_without_shuffle_and_labels_are_optional(
    spark, fit, untrained
):
    documents = with_conflicting_columns(corpus(spark, EDGE_CASE_TEXTS))
    scored_df = fit(
        documents, create_labels_df(spark, [(0, 0), (4, 1), (11, 0)])
    ).score(documents)
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) and conflicting_columns_preserved(rows)
    assert all(
        0 <= row.score <= 1 for row in rows
    ) and "hashpartitioning" not in get_executed_plan(scored_df)
    scores = values(
        fit(documents, create_labels_df(spark, [])).score(documents), "score"
    )
    assert scores == pytest.approx([untrained] * len(EDGE_CASE_TEXTS))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    documents = corpus(spark, [f"text {i}" for i in range(50)])
    labels_df = create_labels_df(
        spark, [(i, label) for i in range(50) for label in (0, 1, None)]
    )
    sample_df = sample_labelled_texts(
        documents, labels_df, max_examples=20, shard_size=8
    )
    resampled_df = sample_labelled_texts(
        documents.union(documents).repartition(5), labels_df, 20, 8
    )
    assert (
        sample_df.collect() == resampled_df.collect()
        and values(sample_df, "label") == [0.5] * 20
    )
    assert sample_df.select(spark_partition_id()).distinct().count() == 3


def test_sampling_large_label_set_selects_smallest_id_hashes(spark):
    documents = spark.range(50_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "1 AS label"
    )
    expected = values(documents.orderBy(xxhash64("doc_id")).limit(300), "text")
    assert (
        values(sample_labelled_texts(documents, documents, 300, 100), "text")
        == expected
    )


def test_features_and_statistics_are_independent_of_other_texts_in_batch():
    texts = pa.array([*EDGE_CASE_TEXTS, "Two words. Two words!\n#1"])
    indices, weights, offsets = features(texts)
    for i in range(len(texts)):
        row_features = features(texts[i : i + 1])
        row_slice = slice(offsets[i], offsets[i + 1])
        assert np.array_equal(row_features[0], indices[row_slice]) and np.allclose(
            row_features[1], weights[row_slice]
        )
        assert np.allclose(statistics(texts[i : i + 1])[0], statistics(texts)[i])
    last_stats = dict(zip(STATISTICS, statistics(texts)[-1], strict=True))
    assert last_stats["repeated_words"] ** 2 == pytest.approx(1 / 5)
    assert last_stats["capitals"] ** 2 == pytest.approx(2 / 24)


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.uniform(-1, 1, (20, 3))
    mapped = FourierFeatures(np.zeros(3), np.ones(3), rng.standard_normal((3, 20_000)))(
        points
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert np.abs(mapped @ mapped.T - kernel).max() < 0.03


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=12))
def test_calibration_matches_isotonic_regression(totals):
    n = len(totals)
    means = [
        [np.mean(totals[a : b + 1] or [0]) / 3 for b in range(n)] for a in range(n)
    ]
    expected = [max(min(means[a][i:]) for a in range(i + 1)) for i in range(n)]
    curve = fit_isotonic((score, total, 3) for score, total in enumerate(totals))
    assert np.interp(range(n), *np.array(curve).T) == pytest.approx(expected)
