"""Collinear chaining of exact matches between two texts, and alignment of the resulting chains."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice
from typing import NamedTuple

# Gap penalty per word skipped in either text; each matched word scores 1.
GAP_COST = 0.1
MAX_GAP_EDITS = 16
EXTENSION_WORDS = 64

# (text position, source position, cumulative edit count)
_Endpoint = tuple[int, int, int]


class Match(NamedTuple):
    """An exact ``length``-word match at ``start`` in a text and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """A text span and a source span with a word-level edit distance of at most ``n_edits``."""

    start: int
    end: int
    source_start: int
    source_end: int
    n_edits: int


class FenwickMax:
    """Fenwick tree for O(log n) prefix-maximum queries over ``size`` (score, match index) pairs."""

    NOTHING = (-math.inf, -1)

    def __init__(self, size: int):
        self._tree = [self.NOTHING] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        """Update the value at the zero-based ``index`` if ``entry`` is greater."""
        index += 1
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], entry)
            index += index & -index

    def best(self, prefix_length: int) -> tuple[float, int]:
        """Return the maximum of the first ``prefix_length`` entries."""
        max_entry = self.NOTHING
        while prefix_length:
            max_entry = max(max_entry, self._tree[prefix_length])
            prefix_length &= prefix_length - 1
        return max_entry


def chains(matches: Sequence[Match]) -> list[list[Match]]:
    """Partition ``matches`` into collinear chains, with the highest-scoring chain first.

    The gap cost separates into one term for the preceding match and one for the following match.
    A sweep over the text can therefore find the best predecessor by querying a Fenwick tree indexed
    by source position (Abouelhoda and Ohlebusch, 2005).
    """
    matches = sorted(matches)
    ends = sorted(
        (m.start + m.length, m.source_start + m.length, i)
        for i, m in enumerate(matches)
    )
    source_ends = sorted({source_end for _, source_end, _ in ends})
    tree, n_ended = FenwickMax(len(source_ends)), 0
    scores, predecessors = [], []
    for match in matches:
        while ends[n_ended][0] <= match.start:
            end, source_end, i = ends[n_ended]
            entry = (scores[i] + GAP_COST * (end + source_end), i)
            tree.offer(bisect_left(source_ends, source_end), entry)
            n_ended += 1
        best_score, predecessor = tree.best(
            bisect_right(source_ends, match.source_start)
        )
        gain = best_score - GAP_COST * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else None)

    result, unassigned = [], set(range(len(matches)))
    for i in sorted(unassigned, key=lambda index: -scores[index]):
        chain = []
        while i in unassigned:
            unassigned.remove(i)
            chain.append(matches[i])
            i = predecessors[i]
        if chain:
            result.append(chain[::-1])
    return result


def align(
    text: list[int],
    source: list[int],
    chain: Sequence[Match],
    words_per_edit: int,
    seed_words: int,
) -> list[Alignment]:
    """Verify a chain's matches against the words, align its gaps, and extend both ends.

    Return the longest alignments that start and end with ``seed_words`` matching words and average
    at most one edit per ``words_per_edit`` words, regardless of how the edits are distributed.
    Alignments may overlap.
    """
    segments = []
    for start, source_start, length in chain:
        anchor = Alignment(
            start, start + length, source_start, source_start + length, 0
        )
        words = text[start : anchor.end]
        if len(words) < length or words != source[source_start : anchor.source_end]:
            continue
        if segments:
            previous = segments[-1][-1]
            gap = text[previous.end : start], source[previous.source_end : source_start]
            max_edits = MAX_GAP_EDITS + len(gap[0]) // words_per_edit
            if (n_edits := edit_distance(*gap, max_edits)) is not None:
                segments[-1].append(anchor._replace(n_edits=previous.n_edits + n_edits))
                continue
        segments.append([anchor])
    endpoints = (
        _find_endpoints(text, source, anchors, seed_words) for anchors in segments
    )
    return [
        alignment
        for starts, ends in endpoints
        for alignment in _longest_alignments(starts, ends, words_per_edit)
    ]


def edit_distance(text: list[int], source: list[int], max_edits: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``max_edits``."""
    if abs(len(text) - len(source)) > max_edits:
        return None
    end_diagonal = len(source) - len(text)
    for n_edits, (diagonals, wavefront) in enumerate(
        islice(_wavefronts(text, source), max_edits + 1)
    ):
        if end_diagonal in diagonals and wavefront[
            end_diagonal - diagonals.start
        ] == len(text):
            return n_edits
    return None


def _find_endpoints(
    text: list[int], source: list[int], anchors: list[Alignment], seed_words: int
) -> tuple[list[_Endpoint], list[_Endpoint]]:
    """Return candidate alignment starts and ends. Edit counts are relative to the first anchor."""

    def get_left_context(words: list[int], pos: int) -> list[int]:
        return words[max(pos - EXTENSION_WORDS, 0) : pos + seed_words][::-1]

    def get_right_context(words: list[int], pos: int) -> list[int]:
        return words[pos - seed_words : pos + EXTENSION_WORDS]

    first, last = anchors[0], anchors[-1]
    left_extensions = _extend_seed(
        get_left_context(text, first.start),
        get_left_context(source, first.source_start),
        seed_words,
    )
    right_extensions = _extend_seed(
        get_right_context(text, last.end),
        get_right_context(source, last.source_end),
        seed_words,
    )
    starts = [(anchor.start, anchor.source_start, anchor.n_edits) for anchor in anchors]
    starts += [
        (first.start - a, first.source_start - b, -n) for a, b, n in left_extensions
    ]
    ends = [(anchor.end, anchor.source_end, anchor.n_edits) for anchor in anchors]
    ends += [
        (last.end + a, last.source_end + b, last.n_edits + n)
        for a, b, n in right_extensions
    ]
    return sorted(starts), ends


def _extend_seed(
    text: list[int], source: list[int], seed_words: int
) -> Iterator[_Endpoint]:
    """Yield the ends of later seed matches, relative to the end of the shared initial seed."""

    def extract_seeds(words: list[int]) -> list[tuple[int, ...]]:
        return list(
            zip(*(words[offset:] for offset in range(seed_words)), strict=False)
        )

    text_seeds = extract_seeds(text)
    source_seeds = extract_seeds(source)
    source_seed_set = set(source_seeds)
    furthest_pos = 0
    if source_seed_set.isdisjoint(text_seeds[1:]):
        return
    last_shared_pos = max(
        pos for pos, seed in enumerate(text_seeds) if seed in source_seed_set
    )
    for n_edits, wavefront in enumerate(
        _wavefronts(text[seed_words:], source[seed_words:])
    ):
        for diagonal, pos in zip(*wavefront, strict=True):
            if pos > furthest_pos and text_seeds[pos] == source_seeds[pos + diagonal]:
                furthest_pos = pos
                yield pos, pos + diagonal, n_edits
        if furthest_pos == last_shared_pos or n_edits == MAX_GAP_EDITS:
            return


def _longest_alignments(
    starts: list[_Endpoint], ends: list[_Endpoint], words_per_edit: int
) -> Iterator[Alignment]:
    """Yield each start's longest alignment within the edit rate limit, skipping contained spans."""
    end_costs = (words_per_edit * n_edits - end for end, _, n_edits in reversed(ends))
    suffix_min_costs = list(accumulate(end_costs, min))[::-1]
    furthest_end = 0
    for start, source_start, n_start_edits in starts:
        n_ends = bisect_right(suffix_min_costs, words_per_edit * n_start_edits - start)
        end, source_end, n_edits = ends[n_ends - 1]
        if n_ends and end > max(start, furthest_end):
            furthest_end = end
            yield Alignment(
                start, end, source_start, source_end, n_edits - n_start_edits
            )


def _wavefronts(
    text: list[int], source: list[int]
) -> Iterator[tuple[range, list[int]]]:
    """Yield diagonals and their furthest ``text`` offsets for 0, 1, 2... edits (Ukkonen, 1985)."""
    text_len, source_len = len(text), len(source)
    diagonals, wavefront = range(1), [-1, -1, -1]
    while True:
        previous, wavefront = wavefront, []
        transitions = zip(diagonals, previous, previous[1:], previous[2:], strict=False)
        for diagonal, pos, same_diagonal_pos, next_diagonal_pos in transitions:
            pos = same_diagonal_pos + 1 if same_diagonal_pos >= pos else pos
            pos = next_diagonal_pos + 1 if next_diagonal_pos >= pos else pos
            limit = (
                text_len if text_len + diagonal < source_len else source_len - diagonal
            )
            while pos < limit and text[pos] == source[pos + diagonal]:
                pos += 1
            wavefront.append(pos if pos < limit else limit)
        yield diagonals, wavefront
        min_diagonal = max(diagonals.start - 1, -text_len)
        wavefront = [-1] * (diagonals.start - min_diagonal + 1) + wavefront + [-1, -1]
        diagonals = range(min_diagonal, min(diagonals.stop, source_len) + 1)
