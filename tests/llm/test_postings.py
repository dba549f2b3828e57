"""Tests for the packed postings shuffle against a plain group-by on the same words."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import RandomTextGenerator, corpus
from tests.support import get_executed_plan, values
from vanehouse.llm import postings
from vanehouse.llm.arrays import run_offsets
from vanehouse.llm.postings import TALLY, Census, map_reduce_postings, pass_spans
from vanehouse.llm.words import Words


@pytest.mark.parametrize(("fan_out", "n_passes"), [(100, 1), (10, 2), (5, 3)])
def test_postings_are_grouped_by_key_after_any_number_of_shuffle_passes(
    spark, monkeypatch, fan_out, n_passes
):
    monkeypatch.setattr(postings, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(postings, "_POSTINGS_PER_BUCKET", 70)
    text_gen = RandomTextGenerator()
    vocabulary = sorted(set(text_gen.words(1_500)))
    word_lists = [text_gen.random.sample(vocabulary, n) for n in range(80)]

    def map_postings(batch):
        words = Words(batch["text"])
        return words.hashes, {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), words.counts)
        }

    def reduce_postings(grouped):
        sizes = np.diff(run_offsets(grouped["key"]))
        return pa.record_batch(
            {"doc_id": grouped["doc_id"], "n_holders": sizes.repeat(sizes)}
        )

    key_stats = Census(97, *np.zeros((2, 0), np.int64))
    documents = corpus(spark, map(" ".join, word_lists))
    result_df = map_reduce_postings(
        documents,
        key_stats,
        ["doc_id"],
        map_postings,
        reduce_postings,
        "doc_id long, n_holders long",
    )
    doc_freq = Counter(word for words in word_lists for word in words)
    expected = [
        (i, doc_freq[w])
        for i, words in enumerate(word_lists)
        for w in words
        if doc_freq[w] > 1
    ]
    assert get_executed_plan(result_df).count("MapInArrow") == n_passes + 1
    assert values(result_df, "doc_id", "n_holders") == sorted(expected)


@pytest.mark.parametrize("n_buckets", [1, 8_192, 8_193, 16_000_000, 8_192**2, 10**9])
def test_no_shuffle_pass_exceeds_max_fan_out(n_buckets):
    spans = pass_spans(n_buckets)
    assert spans[-1] == 1 and len(spans) <= 3
    assert max(np.divide([n_buckets, *spans[:-1]], spans)) <= postings.MAX_FAN_OUT


@pytest.mark.parametrize(
    ("room", "keys"), [(0, []), (2, [4]), (3, [2, 3, 4]), (9, [1, 2, 3, 4])]
)
def test_key_stats_keep_most_frequent_keys_within_limit(spark, monkeypatch, room, keys):
    monkeypatch.setattr(postings, "MAX_POPULAR_KEYS", room)
    batch_counts = (50_000, list(enumerate([400, 600, 3_000, 3_000, 9_000])))
    counts_df = spark.createDataFrame(
        [(batch_counts,), (batch_counts,), (None,)], f"tally {TALLY}"
    )
    assert Census.of(counts_df).keys.tolist() == keys
