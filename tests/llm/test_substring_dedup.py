"""Tests for substring deduplication, using brute-force references and synthetic duplicates."""

from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    RandomTextGenerator,
    collect_by_doc_id,
    corpus,
    conflicting_columns_preserved,
    with_conflicting_columns,
    split_words,
)
from vanehouse.llm import postings, queries, substring_dedup
from vanehouse.llm.chaining import GAP_COST, Match, chains, edit_distance
from vanehouse.llm.substring_dedup import remove_repeated_passages, winnow
from vanehouse.llm.surroundings import SeedContexts

no_deadline = settings(deadline=None, database=None)
POSITIONS = st.integers(0, 150)
WORDS = st.lists(st.integers(0, 2), max_size=12)


def levenshtein(a, b):
    row = np.arange(len(b) + 1)
    for word in a:
        costs = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + [word != w for w in b])
        )
        row = np.minimum.accumulate(costs - np.arange(len(costs))) + np.arange(
            len(costs)
        )
    return row[-1]


def gaps(previous, current):
    ends = previous.start + previous.length, previous.source_start + previous.length
    return current.start - ends[0], current.source_start - ends[1]


@no_deadline
@given(
    st.lists(
        st.builds(Match, POSITIONS, POSITIONS, st.integers(1, 12)),
        min_size=1,
        unique=True,
    )
)
def test_first_chain_has_optimal_score(matches):
    best_scores = {}
    for match in sorted(matches):
        predecessors = [m for m in best_scores if min(gaps(m, match)) >= 0]
        candidate_scores = [
            best_scores[m] - GAP_COST * sum(gaps(m, match)) for m in predecessors
        ]
        best_scores[match] = match.length + max([0, *candidate_scores])
    actual_chains = chains(matches)
    gap_lengths = [gap for pair in pairwise(actual_chains[0]) for gap in gaps(*pair)]
    score = sum(match.length for match in actual_chains[0]) - GAP_COST * sum(
        gap_lengths
    )
    assert min(gap_lengths, default=0) >= 0 and score == pytest.approx(
        max(best_scores.values())
    )
    assert sorted(match for chain in actual_chains for match in chain) == sorted(
        matches
    )


@no_deadline
@given(WORDS, WORDS, st.integers(0, 12))
def test_edit_distance_is_exact_within_bound(a, b, bound):
    distance = levenshtein(a, b)
    assert edit_distance(a, b, bound) == (distance if distance <= bound else None)


@no_deadline
@given(
    st.lists(st.integers(1, 10**9), unique=True), st.integers(0, 30), st.integers(1, 5)
)
def test_winnowing_selects_minimum_hash_per_window(hashes, split_index, window):
    offsets = [0, min(split_index, len(hashes)), len(hashes)]
    starts = [i for a, b in pairwise(offsets) for i in range(a, b - window + 1)]
    expected = sorted({hashes.index(min(hashes[i : i + window])) for i in starts})
    assert (
        winnow(np.array(hashes, np.uint64), np.array(offsets), window).tolist()
        == expected
    )


def test_removes_exact_and_near_duplicate_passages_except_first_occurrence(
    spark, monkeypatch
):
    generator = RandomTextGenerator()
    verbatim = generator.text(50)
    long_passage = generator.words(200)
    contexts = [(generator.text(25), generator.text(25)) for _ in range(44)]
    inserted = [
        f"{verbatim} {generator.text(80)} {' '.join(long_passage)}",
        " ".join(long_passage[:39]),
        "é",
        "",
    ]
    inserted += [verbatim.upper()] * 20 + [
        " ".join(generator.edited(long_passage, 10)) for _ in range(20)
    ]
    texts = [
        f"{a}\n{middle} {b}" for (a, b), middle in zip(contexts, inserted, strict=True)
    ]

    rows = collect_by_doc_id(remove_repeated_passages(corpus(spark, texts)))
    assert all((rows[i].text, rows[i].passages) == (texts[i], []) for i in range(4))
    for i in range(4, 24):
        assert rows[i].text == "{}\n {}".format(*contexts[i])
        assert [tuple(passage) for passage in rows[i].passages] == [
            (0, 25, 75, 25, 75, 0)
        ]
    for i in range(24, 44):
        assert rows[i].n_removed >= 175 and any(
            passage.n_edits for passage in rows[i].passages
        )
        assert rows[i].text.startswith(contexts[i][0]) and rows[i].text.endswith(
            contexts[i][1]
        )

    monkeypatch.setattr(postings, "MIN_POPULARITY", 5)
    assert (
        collect_by_doc_id(remove_repeated_passages(corpus(spark, texts).coalesce(1)))
        == rows
    )


def changed(words, positions):
    """Return a copy of ``words`` with synthetic substitutions at ``positions``."""
    return [f"changed{i}" if i in positions else word for i, word in enumerate(words)]


def test_removes_entire_passage_with_up_to_one_edit_per_five_words(spark):
    generator, texts = RandomTextGenerator(), []
    cases = [(n, range(4, n - 4, step)) for n in (40, 60, 200) for step in (5, 6, 7)]
    cases += [(40, ()), (40, range(4, 12)), (40, range(28, 36)), (60, range(24, 36))]
    for n_words, edit_positions in cases:
        words = generator.words(n_words)
        texts += [
            " ".join(words),
            " ".join([*generator.words(9), *changed(words, edit_positions), "end"]),
        ]
    rows = collect_by_doc_id(remove_repeated_passages(corpus(spark, texts)))
    for i, (n_words, edit_positions) in enumerate(cases):
        actual = [tuple(passage) for passage in rows[2 * i + 1].passages]
        assert actual == [(2 * i, 9, 9 + n_words, 0, n_words, len(edit_positions))]
        assert rows[2 * i].passages == []


@pytest.mark.parametrize("tiled", [False, True])
def test_detects_passage_when_earlier_documents_contain_its_phrases(
    spark, monkeypatch, tiled
):
    if tiled:
        monkeypatch.setattr(postings, "MIN_POPULARITY", 10)
        monkeypatch.setattr(substring_dedup, "TILE_HOLDERS", 10)
    generator = RandomTextGenerator()
    texts = []
    expected = {}
    # Document frequency of each 6-word phrase: low, high, and high for only part of the passage.
    for doc_frequencies in (
        [1] * 55,
        [12] * 55,
        [12] * 30 + [1] * 25,
        [0] * 4 + [12] * 51,
    ):
        words, edit_positions = generator.words(60), range(4, 56, 7)
        for start, n in enumerate(doc_frequencies):
            texts += [
                " ".join([*words[start : start + 6], *generator.words(40)])
                for _ in range(n)
            ]
        texts += [
            " ".join(words),
            " ".join([*generator.words(9), *changed(words, edit_positions), "end"]),
        ]
        expected[len(texts) - 1] = [(len(texts) - 2, 9, 69, 0, 60, len(edit_positions))]
    rows = collect_by_doc_id(remove_repeated_passages(corpus(spark, texts).coalesce(1)))
    actual = {
        i: list(map(tuple, row.passages)) for i, row in rows.items() if row.passages
    }
    assert actual == expected


def test_seed_context_sources_match_brute_force_alignment():
    def find_extensions(target, candidate):
        positions = [
            (a, b) for a in range(45) for b in range(45) if all(target[a : a + 4])
        ]
        matches = (
            (a, b) for a, b in positions if target[a : a + 4] == candidate[b : b + 4]
        )
        return [
            (a, levenshtein(target[: a + 4], candidate[: b + 4])) for a, b in matches
        ]

    def has_shared_passage(target, candidate):
        left = find_extensions(target[47::-1], candidate[47::-1])
        right = find_extensions(target[44:], candidate[44:])
        return any(a + b + 4 >= max(40, 5 * (m + n)) for a, m in left for b, n in right)

    def make_context(words):
        edited = generator.edited(words, generator.random.randrange(16))[
            : generator.random.randrange(5, 50)
        ]
        return ([int(word[1:]) % 0xFFFF + 1 for word in edited] + [0] * 44)[:44]

    generator = RandomTextGenerator()
    left, right = ([generator.words(50) for _ in range(3)] for _ in range(2))
    rows = [
        [*make_context(left[i % 3])[::-1], 1, 2, 3, 4, *make_context(right[i // 3 % 3])]
        for i in range(60)
    ]
    seeds, ids = np.arange(60) // 20, np.arange(60)
    sources = SeedContexts(seeds, ids, np.array(rows, np.uint16), 40, 5, 4).sources()
    for i, source in enumerate(sources):
        candidates = rows[i // 20 * 20 : i] if source < 0 else [rows[source]]
        assert source < i and any(
            has_shared_passage(rows[i], row) for row in candidates
        ) == (source >= 0)
    assert 10 < (sources >= 0).sum() < 50


def test_repeated_word_runs_avoid_all_pairs_comparison(monkeypatch):
    comparison_counts = []
    original_share_passage = SeedContexts._share_passage

    def share_passage_spy(self, targets, candidates):
        comparison_counts.append(len(targets))
        return original_share_passage(self, targets, candidates)

    monkeypatch.setattr(SeedContexts, "_share_passage", share_passage_spy)
    ids = np.arange(600)
    words = np.ones((600, 92), np.uint16)
    words[:, 20:40] = words[:, 52:72] = ids[:, None] + 2
    words[599, 25:40] = words[599, 52:67] = words[400, 20]
    sources = SeedContexts(0 * ids, ids, words, 40, 5, 4).sources()
    assert sources.tolist() == [-1] * 599 + [400]
    assert sum(comparison_counts) < 10 * len(ids)


def test_only_unmatched_documents_are_compared_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "TILE_HOLDERS", 10)
    source_id_expr = "IF(id < 15, NULL, 0) AS source_id"
    postings_df = spark.range(300).selectExpr(
        "id AS doc_id",
        "0 AS start",
        "X'00' AS words",
        "id DIV 200 AS crowd",
        source_id_expr,
    )
    tiles = {}
    for row in substring_dedup._build_cross_part_tiles(postings_df).collect():
        tiles.setdefault(row.tile, set()).add(row.doc_id)
    for doc_id in range(15):
        assert set().union(*(tile for tile in tiles.values() if doc_id in tile)) == set(
            range(200)
        )
    assert sum(map(len, tiles.values())) == 15 * 20 + 185 * 2


def capture_materialized_steps(monkeypatch):
    steps, materialize = [], substring_dedup.written

    def materialize_spy(df):
        steps.append(materialize(df))
        return steps[-1]

    monkeypatch.setattr(substring_dedup, "written", materialize_spy)
    return steps


def test_verification_scales_linearly_for_documents_sharing_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr(postings, "MIN_POPULARITY", 10)
    monkeypatch.setattr(substring_dedup, "TILE_HOLDERS", 10)
    n_verified = spark.sparkContext.accumulator(0)
    verify = substring_dedup._vet

    def verify_spy(rule, batches):
        return verify(rule, (n_verified.add(len(batch)) or batch for batch in batches))

    monkeypatch.setattr(substring_dedup, "_vet", verify_spy)
    generator = RandomTextGenerator()
    boilerplate = generator.words(4)
    phrases = [generator.words(4) for _ in range(200)]
    texts = [[*boilerplate, *generator.words(32), *phrase] for phrase in phrases * 2]
    texts.append(changed(texts[7], range(4, 36, 5)))
    rows = collect_by_doc_id(
        remove_repeated_passages(corpus(spark, list(map(" ".join, texts))).coalesce(1))
    )
    actual = {
        i: list(map(tuple, row.passages)) for i, row in rows.items() if row.passages
    }
    assert actual == {400: [(7, 0, 40, 0, 40, 7)]}
    assert n_verified.value < 3 * len(texts)


@pytest.mark.parametrize("n_last_holders", [10, 200])
def test_detects_passage_with_frequent_seeds_across_partitions(
    spark, monkeypatch, n_last_holders
):
    monkeypatch.setattr(postings, "MIN_POPULARITY", 20)
    monkeypatch.setattr(substring_dedup, "TILE_HOLDERS", 20)
    generator = RandomTextGenerator()
    steps = capture_materialized_steps(monkeypatch)
    words = generator.words(40)
    phrases = [generator.words(4) for _ in range(200)]
    texts = [[*words[:4], *generator.words(32), *phrase] for phrase in phrases * 2]
    texts += [[*generator.words(9), *words[36:]] for _ in range(n_last_holders)]
    texts += [words, changed(words, range(7, 36, 4))]
    rows = collect_by_doc_id(
        remove_repeated_passages(corpus(spark, list(map(" ".join, texts))).coalesce(1))
    )
    actual = {
        i: list(map(tuple, row.passages)) for i, row in rows.items() if row.passages
    }
    assert actual == {len(texts) - 1: [(len(texts) - 2, 0, 40, 0, 40, 8)]}
    verified_dfs = (
        step.where("source_id IS NOT NULL") for step in steps if "leads" in step.columns
    )
    assert {row.start for df in verified_dfs for row in df.collect()} == {0, 36}


def test_passage_with_frequent_seeds_can_match_shorter_source(spark):
    generator = RandomTextGenerator()
    words = generator.words(32)
    texts = [words] * 10 + [[*words[:16], *generator.words(8), *words[16:]]]
    rows = collect_by_doc_id(
        remove_repeated_passages(corpus(spark, list(map(" ".join, texts))))
    )
    actual = {
        i: list(map(tuple, row.passages)) for i, row in rows.items() if row.passages
    }
    assert actual == {10: [(0, 0, 40, 0, 32, 8)]}


def test_skips_excerpt_lookup_for_isolated_seeds_inside_exact_duplicate(
    spark, monkeypatch
):
    generator = RandomTextGenerator()
    steps = capture_materialized_steps(monkeypatch)
    words = generator.words(60)
    texts = [
        [*words[start : start + 4], *generator.words(9)]
        for start in [0] * 10 + [10, 20, 30]
    ]
    documents_df = corpus(spark, list(map(" ".join, [*texts, words, words])))
    rows = collect_by_doc_id(remove_repeated_passages(documents_df))
    assert list(map(tuple, rows[14].passages)) == [(13, 0, 60, 0, 60, 0)]
    assert [(row.doc_id, row.source_id) for row in steps[-1].collect()] == [(14, 13)]


def test_detects_all_fifty_word_duplicates_without_false_positives(spark, corpora):
    documents_df = queries.read_table(spark, corpora["sf0.01"], "documents")
    words_by_doc = {
        doc_id: split_words(row.text)
        for doc_id, row in sorted(collect_by_doc_id(documents_df).items())
    }
    rows = collect_by_doc_id(queries.repeated_passages(spark, corpora["sf0.01"]))
    first_doc_by_hash = {}
    for doc_id, words in words_by_doc.items():
        passages = rows[doc_id].passages
        for start in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                < doc_id
            ):
                assert any(p.start < start + 50 and start < p.end for p in passages)
        for p in passages:
            duplicate = words[p.start : p.end]
            source = words_by_doc[p.source_id][p.source_start : p.source_end]
            assert p.source_id < doc_id and len(duplicate) >= max(40, 5 * p.n_edits)
            assert duplicate == source or levenshtein(duplicate, source) <= p.n_edits
    matched_ids = {
        i
        for row in rows.values()
        for p in row.passages
        for i in (row.doc_id, p.source_id)
    }
    assert len(matched_ids) > 50 and matched_ids == {
        i for i, row in rows.items() if row.shares_passage
    }


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    generator = RandomTextGenerator()
    text = generator.text(60)
    other_text = generator.text(60)
    documents_df = corpus(
        spark, [text, text, text, text, other_text, text], [1, 1, 2, 2, 2, None]
    )
    result_df = remove_repeated_passages(with_conflicting_columns(documents_df))
    rows = result_df.orderBy("doc_id", "text").collect()
    expected = [(None, text), (1, text), (1, text), (2, ""), (2, ""), (2, other_text)]
    assert [
        (row.doc_id, row.text) for row in rows
    ] == expected and conflicting_columns_preserved(rows)
