"""Tests comparing the array helpers and word hashing with pure-Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import lower_ascii, split_words
from vanehouse.llm.arrays import (
    iter_blocks,
    distinct_per_list,
    groups,
    lengths_to_offsets,
    reduce_lists,
)
from vanehouse.llm.words import SPLIT_AT_PUNCTUATION, Words

FRAGMENTS = st.sampled_from([*"aAbé \n\t\x00.É_9", "abcdefgh", "ABCDEFGH", " "])
TEXTS = st.lists(st.none() | st.lists(FRAGMENTS, max_size=30).map("".join), max_size=6)
no_deadline = settings(deadline=None, database=None)


def assert_one_to_one(items, hashes):
    pairs = set(zip(items, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(items)) == len(set(hashes.tolist()))


@no_deadline
@given(TEXTS)
def test_words_and_hashes_map_one_to_one(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert_one_to_one(
        [word for text in texts for word in split_words(text)], Words(sliced).hashes
    )
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words = [word for text in texts for word in re.findall(pattern, lower_ascii(text))]
    assert_one_to_one(words, Words(sliced, SPLIT_AT_PUNCTUATION).hashes)


@no_deadline
@given(TEXTS)
def test_shingles_do_not_cross_text_boundaries(texts):
    tokenized = [split_words(text) for text in texts]
    expected = [
        [tuple(w[i : i + 3]) for i in range(max(len(w) - 2, bool(w)))]
        for w in tokenized
    ]
    hashes, offsets = Words(pa.array(texts, pa.string())).shingles(
        3, whole_if_shorter=True
    )
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
    assert_one_to_one(
        [shingle for shingles in expected for shingle in shingles], hashes
    )


@no_deadline
@given(st.lists(st.lists(st.integers(0, 4))))
def test_lists_are_reduced_and_deduplicated_independently(lists):
    flat = np.array([value for sublist in lists for value in sublist], np.int64)
    offsets = lengths_to_offsets(
        np.array([len(sublist) for sublist in lists], np.int64)
    )
    assert reduce_lists(np.add, flat, offsets).tolist() == [
        sum(sublist) for sublist in lists
    ]
    distinct, distinct_offsets, counts = distinct_per_list(flat, offsets)
    for sublist, start, end in zip(
        lists, distinct_offsets, distinct_offsets[1:], strict=False
    ):
        assert distinct[start:end].tolist() == sorted(set(sublist))
        assert counts[start:end].tolist() == [
            sublist.count(value) for value in sorted(set(sublist))
        ]


@no_deadline
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_groups_are_not_split_across_batches(keys, batch_size):
    batches = [
        pa.record_batch({"k": keys[i : i + batch_size]})
        for i in range(0, len(keys), batch_size)
    ]
    regrouped = [batch["k"].to_pylist() for batch in groups(batches, "k")]
    assert [key for batch in regrouped for key in batch] == keys
    assert sum(len(set(batch)) for batch in regrouped) == len(set(keys))


def test_iter_blocks_splits_by_byte_size_and_preserves_all_texts():
    texts = ["a" * 4, None, "b" * 4, "c" * 30, "", "d"]
    blocks = [
        block.to_pylist()
        for block in iter_blocks([pa.array(texts), pa.array([], pa.string())], 8)
    ]
    assert blocks == [texts[:3], texts[3:4], texts[4:]]
