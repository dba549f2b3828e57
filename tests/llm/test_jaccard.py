"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    corpus,
    conflicting_columns_preserved,
    with_conflicting_columns,
    split_words,
)
from tests.support import values
from vanehouse.llm import jaccard, postings
from vanehouse.llm.jaccard import JaccardJoin
from vanehouse.llm.trie import TokenSet, trie_join


def shingle_set(text):
    words = split_words(text)
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_similar_pairs(sets):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]


def reference_component_labels(n_nodes, edges):
    labels = list(range(n_nodes))
    for i, j in edges:
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_texts():
    """Build exact duplicates and near duplicates on both sides of the similarity threshold.

    Includes a chain of overlapping sliding windows and texts that share a template.
    """
    text_gen = RandomTextGenerator(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for length, n_members in ((90, 60), (200, 25), (12, 6), (400, 8)):
        base_words = text_gen.words(length)
        edit_counts = (
            text_gen.random.randrange(length // 25 + 2) for _ in range(n_members)
        )
        texts += [" ".join(text_gen.edited(base_words, n)) for n in edit_counts]
    chain_words = text_gen.words(400)
    template = text_gen.text(100)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [f"{template} {text_gen.text(n)}" for n in range(8, 28)]
    text_gen.random.shuffle(texts)
    return texts


SETS = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 3)), min_size=1
)


@settings(deadline=None, database=None, max_examples=300)
@given(SETS, SETS, st.sampled_from([30, 60, 80, 100]))
def test_trie_join_matches_brute_force(indexed_sets, probe_sets, threshold_percent):
    def sum_weights(tokens):
        return sum(token % 3 + 1 for token in tokens)

    def to_token_sets(sets):
        paths = [
            (np.array(sorted(tokens)), sum_weights(tokens) + n_unshared)
            for tokens, n_unshared in sets
        ]
        return [TokenSet(path, path % 3 + 1, size) for path, size in paths]

    expected = {
        (i, j, sum_weights(a & b))
        for i, (a, a_unshared) in enumerate(indexed_sets)
        for j, (b, b_unshared) in enumerate(probe_sets)
        if 100 * sum_weights(a & b)
        >= threshold_percent * (sum_weights(a | b) + a_unshared + b_unshared)
    }
    actual = trie_join(
        to_token_sets(indexed_sets), to_token_sets(probe_sets), threshold_percent
    )
    assert {
        (i, *hit) for i, *hits in actual for hit in zip(*hits, strict=True)
    } == expected


@pytest.mark.parametrize("crowded", [False, True])
def test_edges_and_components_match_brute_force(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(jaccard, "TILE_TOKENS", 1_000)
        monkeypatch.setattr(postings, "MIN_POPULARITY", 15)
    texts = make_near_duplicate_texts()
    sets = [shingle_set(text) for text in texts]
    edges = brute_force_similar_pairs(sets)
    join = JaccardJoin(corpus(spark, texts))

    components = reference_component_labels(len(sets), edges)
    expected = [(i, len(shingles), components[i]) for i, shingles in enumerate(sets)]
    assert values(join.components(), "doc_id", "n_shingles", "component_id") == expected

    representatives = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    assert values(join.members(), "doc_id", "representative_id") == list(
        enumerate(representatives)
    )
    expected_edges = [
        (i, j, len(sets[i] & sets[j]))
        for i, j in edges
        if (representatives[i], representatives[j]) == (i, j)
    ]
    assert values(join.links(), "left_id", "right_id", "n_common") == expected_edges
    degrees = [(i, sum(i in edge for edge in edges)) for i in range(len(sets))]
    assert values(join.link_counts(), "doc_id", "n_links") == degrees


def test_match_requires_at_least_eighty_percent_similarity(spark):
    text_gen = RandomTextGenerator()
    a, b = text_gen.words(104), text_gen.words(105)
    texts = [" ".join(words) for words in (a, a[:84], b, b[:84])]
    components_df = JaccardJoin(
        corpus(spark, texts, ids=[-(2**63), 2**63 - 1, 0, 1])
    ).components()
    assert values(components_df, "component_id") == [-(2**63), -(2**63), 0, 1]


@pytest.mark.parametrize("popularity", [3, 1_000])
def test_duplicate_rows_do_not_double_count_shingles(spark, monkeypatch, popularity):
    monkeypatch.setattr(postings, "MIN_POPULARITY", popularity)
    text_gen = RandomTextGenerator()
    shared_prefix = text_gen.text(50)
    texts = [f"{shared_prefix} {text_gen.text(50)}" for _ in range(2)]
    assert JaccardJoin(corpus(spark, texts * 9, [1, 2] * 9)).links().collect() == []


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    text_gen = RandomTextGenerator()
    a, b, c = (text_gen.text(60) for _ in range(3))
    rows = [
        (1, a),
        (1, a),
        (2, f"{a} more"),
        (2, b),
        (None, f"{b} more"),
        (None, c),
        (3, None),
    ]
    ids, texts = zip(*rows, strict=True)
    documents = with_conflicting_columns(corpus(spark, texts, list(ids)))
    deduplicated_df = JaccardJoin(documents).drop_duplicates()
    actual = deduplicated_df.collect()
    assert (
        deduplicated_df.columns == documents.columns
        and conflicting_columns_preserved(actual)
    )
    assert len(actual) == 4
    assert {(row.doc_id, row.text) for row in actual} == {
        (1, a),
        (2, b),
        (None, c),
        (3, None),
    }
