"""Match each occurrence of a seed to an earlier one that shares a passage around that seed.

Each occurrence has a *context*: a row of 16-bit word hashes centred on the seed and zero-padded
beyond the ends of its text. One source is enough to remove a seed, so the search for an occurrence
stops at its first match. Until then, no earlier occurrence that could match is skipped.
"""

import math
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise, permutations

import numpy as np

from vanehouse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_lists,
    run_offsets,
)

_ALIGNMENT_BATCH_SIZE = 1 << 10
_PAIR_BATCH_SIZE = 1 << 12
_CANDIDATE_BATCH_SIZE = 1 << 20
_INITIAL_ATTEMPTS = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POPCOUNT_TABLE = np.array([byte.bit_count() for byte in range(256)])


class SeedContexts:
    """The context ``words`` of each occurrence in ``seeds``, sorted by seed and then by document.

    ``is_shared`` marks the seeds in each context that may occur in another document (default: all).
    """

    def __init__(
        self,
        seeds: np.ndarray,
        doc_ids: np.ndarray,
        words: np.ndarray,
        min_words: int,
        words_per_edit: int,
        seed_words: int,
        is_shared: np.ndarray | bool = True,
    ):
        self._seeds = seeds
        self._doc_ids = doc_ids
        self._words = words
        self._words_per_edit = words_per_edit
        self._seed_words = seed_words
        self._reach = (words.shape[1] - seed_words) // 2
        self._is_shared = np.broadcast_to(is_shared, (len(words), 2 * self._reach + 1))
        # Minimum distance, in words, between the starts of a passage's first and last seeds.
        self._span = min_words - seed_words
        self._source_span = self._span - min_words // words_per_edit
        self._score_type = np.min_scalar_type(-4 * words_per_edit * words.shape[1])

    def sources(self, is_resolved: np.ndarray | bool = False) -> np.ndarray:
        """Return, per occurrence, one in an earlier document that shares a passage, or -1.

        Occurrences marked ``is_resolved`` get -1 without a search, but can be sources for others.
        """
        all_rows = np.arange(len(self._seeds))
        sources = np.where(is_resolved, all_rows, -1)

        def verify_pairs(queries: np.ndarray, candidates: np.ndarray) -> None:
            is_eligible = (sources[queries] < 0) & (
                self._doc_ids[candidates] < self._doc_ids[queries]
            )
            queries, candidates = queries[is_eligible], candidates[is_eligible]
            for start in range(0, len(queries), _PAIR_BATCH_SIZE):
                a, b = (
                    side[start : start + _PAIR_BATCH_SIZE]
                    for side in (queries, candidates)
                )
                pending = np.flatnonzero(sources[a] < 0)
                matches = pending[self._share_passage(a[pending], b[pending])]
                occurrences, first_indices = np.unique(a[matches], return_index=True)
                sources[occurrences] = b[matches[first_indices]]

        # Fast path: exact matches that end or begin with the seed need no search.
        length = self._span + self._seed_words
        for start in (self._reach - self._span, self._reach):
            full_rows = np.flatnonzero(
                self._words[:, [start, start + length - 1]].all(1)
            )
            words = self._words[full_rows, start : start + length]
            first_indices = _first_with_same_context(self._seeds[full_rows], words)
            is_eligible = (sources[full_rows] < 0) & (
                self._doc_ids[full_rows[first_indices]] < self._doc_ids[full_rows]
            )
            is_eligible &= (words == words[first_indices]).all(1)
            sources[full_rows[is_eligible]] = full_rows[first_indices[is_eligible]]
        verify_pairs(all_rows, self._originals)
        is_canonical = self.stands()

        group_starts = _run_starts(self._seeds)
        verify_pairs(all_rows, group_starts)
        is_pending = (
            is_canonical & (sources < 0) & (self._doc_ids > self._doc_ids[group_starts])
        )
        if is_pending.any():
            occurrences = np.flatnonzero(
                is_canonical & np.isin(group_starts, group_starts[is_pending])
            )
            for pairs in self._candidates(occurrences, sources):
                verify_pairs(*pairs)
        return np.where(is_resolved, -1, sources)

    def stands(self) -> np.ndarray:
        """Return a mask of canonical occurrences: those in the first document with their context."""
        return self._doc_ids[self._originals] == self._doc_ids

    @cached_property
    def _originals(self) -> np.ndarray:
        return _first_with_same_context(self._seeds, self._words)

    def _candidates(
        self, occurrences: np.ndarray, sources: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each occurrence, until it is matched, with earlier ones that share a *probe* key.

        Probes are chosen so that every passage contains one. They start as secondary seeds. An
        occurrence with many candidates left switches to its rarest words if those give fewer pairs.
        """

        def filter_pending(
            index: _Index, probes: np.ndarray, n_tried: int
        ) -> np.ndarray:
            is_pending = sources[occurrences[index.owners[probes]]] < 0
            return probes[is_pending & (index.n_earlier[probes] > n_tried)]

        def iter_pairs(
            index: _Index, probes: np.ndarray, n_tried: int, limit: float = math.inf
        ):
            while n_tried < limit and len(
                probes := filter_pending(index, probes, n_tried)
            ):
                for queries, candidates in index.pairs(
                    probes, n_tried, 4 * n_tried + 1
                ):
                    yield occurrences[queries], occurrences[candidates]
                n_tried = 4 * n_tried + 1

        seed_index = _Index(
            *self._second_seeds(occurrences), self._doc_ids[occurrences]
        )
        probes = self._seed_leads(
            seed_index, occurrences, np.flatnonzero(sources[occurrences] < 0)
        )
        yield from iter_pairs(seed_index, probes, 0, _INITIAL_ATTEMPTS)
        probes = filter_pending(seed_index, probes, _INITIAL_ATTEMPTS)
        costs = seed_index.costs(probes)
        # A second index is only worthwhile for seed groups with several pairs left per occurrence.
        groups = _run_starts(self._seeds[occurrences])
        is_expensive = (
            np.bincount(groups, costs) > _INITIAL_ATTEMPTS * np.bincount(groups)
        )[groups]
        if is_expensive.any():
            word_index = _Index(
                *self._sided_words(occurrences, is_expensive),
                self._doc_ids[occurrences],
            )
            word_probes = self._word_leads(
                word_index, occurrences, np.flatnonzero(is_expensive & (costs > 0))
            )
            use_words = is_expensive & (word_index.costs(word_probes) < costs)
            yield from iter_pairs(
                word_index, word_probes[use_words[word_index.owners[word_probes]]], 0
            )
            probes = probes[~use_words[seed_index.owners[probes]]]
        yield from iter_pairs(seed_index, probes, _INITIAL_ATTEMPTS)

    def _second_seeds(self, occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of (central seed, shared context seed) pairs, and their position mask."""
        is_shared = self._is_shared[occurrences]
        words = self._words[occurrences]
        return hash_seed_pairs(self._seeds[occurrences], words, is_shared), is_shared

    def _sided_words(
        self, occurrences: np.ndarray, is_indexed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (seed, word, side) hashes for the indexed occurrences, and their position mask."""
        hashes = (
            mix64(self._seeds[occurrences[is_indexed]])[:, None]
            + self._words[occurrences[is_indexed]]
        )
        hashes[:, : self._reach] += np.uint64(1 << 16)
        hashes[:, self._reach + self._seed_words :] += np.uint64(2 << 16)
        hashes *= _HASH_MULTIPLIER
        return hashes.ravel(), is_indexed[:, None].repeat(hashes.shape[1], 1)

    def _seed_leads(
        self, index: "_Index", occurrences: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Select seed probes, skipping each occurrence's most frequent window of ``_span`` seeds.

        No such window includes both ends of a passage, so frequent seeds such as boilerplate can
        be skipped without missing a match.
        """
        n_positions = 2 * self._reach + 1
        words = self._words[occurrences[rows]]
        counts = index.counts(rows) * (
            (words[:, :n_positions] > 0) & (words[:, -n_positions:] > 0)
        )
        prefix_sums = np.pad(counts.cumsum(1), ((0, 0), (1, 0)))
        skip_starts = (
            prefix_sums[:, self._span :]
            - prefix_sums[:, : n_positions + 1 - self._span]
        ).argmax(1)
        offsets = np.arange(n_positions) - skip_starts[:, None]
        return index.leads(
            rows, (counts > 0) & ((offsets < 0) | (offsets >= self._span))
        )

    def _word_leads(
        self, index: "_Index", occurrences: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Select enough of the rarest words as probes that the rest cannot form a passage."""
        counts = index.counts(rows) * (self._words[occurrences[rows]] > 0)
        thresholds = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        position_counts = np.ascontiguousarray(counts.T)
        threshold = 0
        while len(pending):
            thresholds[pending] = threshold
            pending = pending[
                self._fits_with(
                    position_counts.take(pending, 1) > threshold, self._span
                )
            ]
            threshold = 2 * threshold + 1
        return index.leads(rows, (counts > 0) & (counts <= thresholds[:, None]))

    def _share_passage(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Check which pairs share a passage, aligning only those that cheap bounds cannot decide."""
        queries, candidates = (
            np.ascontiguousarray(self._words[side].T) for side in (a, b)
        )
        is_word = queries > 0
        is_match = self._fits_with(is_word & (queries == candidates), self._span)
        undecided = np.flatnonzero(~is_match)
        if not len(undecided):
            return is_match
        queries, candidates = (
            side.take(undecided, 1) for side in (queries, candidates)
        )

        query_hits = queries == candidates
        candidate_hits = queries == candidates
        for shift in range(1, len(queries) // self._words_per_edit + 1):
            for query_slice, candidate_slice in permutations(
                [slice(shift, None), slice(-shift)]
            ):
                is_equal = queries[query_slice] == candidates[candidate_slice]
                query_hits[query_slice] |= is_equal
                candidate_hits[candidate_slice] |= is_equal
        viable = np.flatnonzero(self._fits_with(query_hits & (queries > 0), self._span))
        # Words that appear only in the source also count as edits.
        candidate_hits = (candidate_hits & (candidates > 0)).take(viable, 1)
        viable = undecided[viable[self._fits_with(candidate_hits, self._source_span)]]
        for start in range(0, len(viable), _ALIGNMENT_BATCH_SIZE):
            batch = viable[start : start + _ALIGNMENT_BATCH_SIZE]
            queries, candidates = (
                self._outwards(self._words[side[batch]].T) for side in (a, b)
            )
            is_match[batch] = self._fits(
                self._edits(queries.copy(), candidates.copy()), self._span
            )
        return is_match

    def _outwards(self, rows: np.ndarray) -> np.ndarray:
        """Order word rows from the seed outwards, with left-side columns before right-side ones."""
        return np.hstack([rows[::-1][self._reach :], rows[self._reach :]])

    def _fits_with(self, is_match: np.ndarray, span: int) -> np.ndarray:
        """Check whether a passage exists when exactly the unmatched words count as edits."""
        is_edit = ~self._outwards(is_match)
        edits = np.zeros(is_edit.shape, np.int16)
        for i in range(self._seed_words, len(edits)):
            edits[i] = edits[i - 1] + is_edit[i]
        edits = edits[self._seed_words - 1 :]
        seed_has_edit = np.any(
            [is_edit[i : i + len(edits)] for i in range(self._seed_words)], 0
        )
        return self._fits(edits + seed_has_edit * np.int16(len(is_match)), span)

    def _edits(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the minimum edits to extend the seed by 0, 1, 2... words and end in a shared seed.

        Each row of edit distances is stored as bit vectors of its +1 and -1 deltas (Myers, 1999).
        """
        seed_words = self._seed_words
        dtype = np.int64 if len(candidates) < 63 else object
        match_masks = np.zeros(queries.shape, dtype)
        for start in reversed(range(0, len(candidates), 8)):
            byte_masks = np.zeros(queries.shape, np.uint8)
            for word in candidates[start : start + 8][::-1]:
                byte_masks += byte_masks
                byte_masks += (queries == word).view(np.uint8)
            match_masks <<= 8
            match_masks |= byte_masks
        match_masks[queries == 0] = 0
        v_pos, v_neg = np.zeros((2, self._reach + 1, queries.shape[1]), dtype)
        v_pos[0] = full_mask = (1 << self._reach) - 1
        for i, matches in enumerate(match_masks[seed_words:] >> seed_words):
            diag_zero = (
                ((matches & v_pos[i]) + v_pos[i]) ^ v_pos[i] | matches | v_neg[i]
            )
            pos = (v_neg[i] | ~(diag_zero | v_pos[i])) << 1 | 1
            neg = (v_pos[i] & diag_zero) << 1
            v_pos[i + 1], v_neg[i + 1] = (
                neg | ~(diag_zero | pos)
            ) & full_mask, pos & diag_zero & full_mask

        end_masks = match_masks[: len(v_pos)].copy()
        for i in range(1, seed_words):
            end_masks &= match_masks[i : i + len(v_pos)] >> i
        # An endpoint that can be extended by another matching word is never optimal.
        end_masks[:-1] &= ~(end_masks[1:] >> 1)
        edits = np.full(end_masks.shape, self._words.shape[1], self._score_type)
        cells, flat_edits = np.flatnonzero(end_masks != 0), edits.ravel()
        end_masks = end_masks.take(cells)
        while len(end_masks):
            prefix_mask = ~end_masks & (end_masks - 1)
            pos, neg = (
                _popcount(deltas.take(cells) & prefix_mask) for deltas in (v_pos, v_neg)
            )
            flat_edits[cells] = np.minimum(
                flat_edits[cells], cells // edits.shape[1] + pos - neg
            )
            end_masks &= end_masks - 1
            cells, end_masks = cells[end_masks > 0], end_masks[end_masks > 0]
        return edits

    def _fits(self, edits: np.ndarray, span: int) -> np.ndarray:
        """Check for left and right endpoints at least ``span`` apart and within the edit budget."""
        lengths = np.arange(len(edits), dtype=self._score_type)[:, None]
        left, right = np.hsplit(
            lengths - self._words_per_edit * edits.astype(lengths.dtype), 2
        )
        for i in reversed(range(self._reach)):
            np.maximum(right[i], right[i + 1], out=right[i])
        return (
            left + right[np.maximum(span - lengths[:, 0], 0)] >= -self._seed_words
        ).any(0)


class _Index:
    """An inverted index from each shared hash to a posting list of occurrences in document order.

    ``is_indexed`` has one row per occurrence and marks the positions of the ``hashes``. An
    occurrence has one *entry* per list even if it repeats the hash. Entry 0 covers unshared hashes.
    """

    def __init__(self, hashes: np.ndarray, is_indexed: np.ndarray, doc_ids: np.ndarray):
        n_positions = is_indexed.shape[1]
        cell_bits = np.uint64(is_indexed.size.bit_length())
        keys = hashes >> cell_bits
        keys <<= cell_bits
        keys += np.flatnonzero(is_indexed).view(np.uint64)
        keys.sort()
        is_duplicate = (keys[1:] ^ keys[:-1]) < 1 << cell_bits
        keys = keys[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
        cells = (keys & (1 << cell_bits) - 1).view(np.int64)
        keys >>= cell_bits
        runs = run_offsets(keys, cells // n_positions)
        self._entries = np.zeros((len(doc_ids), n_positions), np.int32)
        self._entries.ravel()[cells] = np.arange(1, len(runs), dtype=np.int32).repeat(
            np.diff(runs)
        )

        keys = keys[runs[:-1]]
        owners = cells[runs[:-1]] // n_positions
        list_offsets = run_offsets(keys)
        n_earlier = _run_starts(keys, doc_ids[owners]) - list_offsets[:-1].repeat(
            np.diff(list_offsets)
        )
        self.owners = np.append(0, owners)
        self.n_earlier = np.append(0, n_earlier)
        self._begins = list_offsets[:-1] + 1
        self._digests = reduce_lists(
            np.add, mix64(np.arange(1, len(doc_ids) + 1))[owners], list_offsets
        )

    def counts(self, rows: np.ndarray) -> np.ndarray:
        """Count, for each hash in ``rows``, the occurrences in earlier documents that contain it."""
        return self.n_earlier[self._entries[rows]]

    def leads(self, rows: np.ndarray, is_probe: np.ndarray) -> np.ndarray:
        """Return the selected entries by occurrence, deduplicating identical posting lists."""
        entries = self._entries[rows][is_probe]
        entries = entries[run_offsets(entries)[:-1]]
        dedup_keys = self._digests[self._lists(entries)] + self.owners[entries].view(
            np.uint64
        )
        return entries[np.sort(np.unique(dedup_keys, return_index=True)[1])]

    def costs(self, probes: np.ndarray) -> np.ndarray:
        """Return, per occurrence, an upper bound on the number of pairs its ``probes`` produce."""
        return np.bincount(
            self.owners[probes], self.n_earlier[probes], len(self._entries)
        )

    def pairs(
        self, probes: np.ndarray, start: int, end: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each probe's occurrence with the earlier ones at ``start:end`` in its posting list."""
        sizes = np.minimum(self.n_earlier[probes], end) - start
        for a, b in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // _CANDIDATE_BATCH_SIZE)
        ):
            candidates = self.owners[
                concat_ranges(
                    self._begins[self._lists(probes[a:b])] + start, sizes[a:b]
                )
            ]
            pairs = np.sort(
                self.owners[probes[a:b]].repeat(sizes[a:b]) << 32 | candidates
            )
            pairs = pairs[run_offsets(pairs)[:-1]]
            yield pairs >> 32, pairs & 0xFFFFFFFF

    def _lists(self, entries: np.ndarray) -> np.ndarray:
        return self._begins.searchsorted(entries, "right") - 1


def hash_seed_pairs(
    seeds: np.ndarray, words: np.ndarray, is_secondary: np.ndarray
) -> np.ndarray:
    """Hash each occurrence's own seed with every marked seed in its ``words``, in row order."""
    n_extra_words = words.shape[1] - is_secondary.shape[1]
    rows = np.arange(len(words)).repeat(np.count_nonzero(is_secondary, 1))
    hashes = mix64(seeds)[rows]
    starts = np.flatnonzero(is_secondary) + rows * n_extra_words
    for offset in range(n_extra_words + 1):
        hashes += words.ravel()[offset:][starts]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _first_with_same_context(seeds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return, per occurrence, the index of the first one with the same seed and ``words``."""
    weights = mix64(np.arange(1, words.shape[1] + 1))
    digests = np.einsum("ij,j->i", words, weights) + seeds.view(np.uint64)
    _, first_indices, inverse = np.unique(
        digests, return_index=True, return_inverse=True
    )
    return first_indices[inverse]


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return, per position, the start index of its run of equal ``keys``."""
    runs = run_offsets(*keys)
    return np.repeat(runs[:-1], np.diff(runs))


def _popcount(values: np.ndarray) -> np.ndarray:
    if values.dtype != object and hasattr(np, "bitwise_count"):
        return np.bitwise_count(values).astype(np.int64)
    shifts = range(0, int(values.max()).bit_length() + 1, 8)
    return sum(
        _POPCOUNT_TABLE[(values >> shift & 0xFF).astype(np.int64)] for shift in shifts
    )
