"""Trie-based set similarity join, run by each task on one tile of the Jaccard join."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from vanehouse.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges


class TokenSet(NamedTuple):
    """A set of ``size`` shingles that stores only those that may also occur in another set.

    ``tokens`` is sorted ascending, and ``weights`` holds the number of shingles per token.
    """

    tokens: np.ndarray
    weights: np.ndarray
    size: int


@dataclass
class Node:
    """A trie node reached via the tokens in ``edge``. A leaf's ``member`` is its stored set's index.

    Sets in the subtree have at least ``least_size`` shingles, at most ``most_left`` after the edge.
    """

    edge: np.ndarray
    most_left: int
    least_size: int
    member: int | None
    children: list["Node"] = field(default_factory=list)


def build_trie(sets: list[TokenSet]) -> Node:
    """Build a path-compressed trie of one or more sets, sorted so each subtree is contiguous."""
    order = sorted(range(len(sets)), key=lambda i: sets[i].tokens.tobytes())
    paths = [sets[i] for i in order]
    prefix_lengths = np.array(
        [_common_prefix_length(a.tokens, b.tokens) for a, b in pairwise(paths)]
    )
    total_weights, sizes = np.array(
        [(path.weights.sum(), path.size) for path in paths]
    ).T

    roots = []
    stack = [(0, len(paths), 0, roots)]
    while stack:
        low, high, depth, siblings = stack.pop()
        path, is_leaf = paths[low], high - low == 1
        split_depth = (
            len(path.tokens) if is_leaf else prefix_lengths[low : high - 1].min()
        )
        node = Node(
            edge=path.tokens[depth:split_depth],
            most_left=total_weights[low:high].max() - path.weights[:split_depth].sum(),
            least_size=sizes[low:high].min(),
            member=order[low] if is_leaf else None,
        )
        siblings.append(node)
        if not is_leaf:
            splits = (
                low + 1 + np.flatnonzero(prefix_lengths[low : high - 1] == split_depth)
            )
            stack += [
                (*bounds, split_depth, node.children)
                for bounds in pairwise([low, *splits, high])
            ]
    return roots[0]


def trie_join(
    stored_sets: list[TokenSet], probes: list[TokenSet], threshold_pct: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (set index, probe indices, overlaps) for matches at least ``threshold_pct`` similar.

    All probes traverse the trie together, so their overlap with an edge is computed once for all
    sets below it. A probe is pruned from a subtree once too few shingles remain, in the probe or
    the subtree, to reach the overlap required by even the smallest set there.
    """
    index = _ProbeIndex(probes)
    probe_ids = np.arange(len(probes))
    stack = [(build_trie(stored_sets), probe_ids, np.zeros_like(probe_ids))]
    while stack:
        node, active, overlaps = stack.pop()
        edge_overlaps, remaining = index.walk(node.edge, active)
        overlaps = overlaps + edge_overlaps
        max_overlaps = overlaps + np.minimum(remaining, node.most_left)
        is_viable = (100 + threshold_pct) * max_overlaps >= threshold_pct * (
            index.sizes[active] + node.least_size
        )
        active, overlaps = active[is_viable], overlaps[is_viable]
        if len(active) and node.member is not None:
            yield node.member, active, overlaps
        elif len(active):
            stack += [(child, active, overlaps) for child in node.children]


class _ProbeIndex:
    """Inverted and forward indexes over the probes' tokens."""

    def __init__(self, probes: list[TokenSet]):
        self.sizes = np.array([probe.size for probe in probes])
        tokens = np.concatenate([probe.tokens for probe in probes])
        weights = np.concatenate([probe.weights for probe in probes])
        self._offsets = lengths_to_offsets([len(probe.tokens) for probe in probes])
        self._weight_before = lengths_to_offsets(weights)
        owners = parent_indices(self._offsets)
        order = np.argsort(tokens)
        self._tokens = tokens[order]
        self._owners = owners[order]
        self._weights = weights[order]
        self._by_owner_and_rank = owners * len(tokens) + np.argsort(order)

    def walk(
        self, edge: np.ndarray, active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each ``active`` probe's overlap with ``edge`` and a bound on its shingles left."""
        if not len(edge):
            return np.zeros_like(active), self.sizes[active]
        starts, ends = (
            np.searchsorted(self._tokens, edge, side) for side in ("left", "right")
        )
        postings = concat_ranges(starts, ends - starts)
        overlaps = np.bincount(
            self._owners[postings], self._weights[postings], len(self.sizes)
        )
        suffix_starts = np.searchsorted(
            self._by_owner_and_rank, active * len(self._tokens) + ends[-1]
        )
        remaining = (
            self._weight_before[self._offsets[active + 1]]
            - self._weight_before[suffix_starts]
        )
        return overlaps[active].astype(np.int64), remaining


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    min_length = min(len(a), len(b))
    mismatches = np.flatnonzero(a[:min_length] != b[:min_length])
    return mismatches[0] if len(mismatches) else min_length
