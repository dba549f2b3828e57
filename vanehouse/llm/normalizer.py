"""SentencePiece text normalisation that tracks the source offset of each output byte."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vanehouse.llm.arrays import concat_ranges, to_bytes

SPACE = ord(" ")
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class Normalized(NamedTuple):
    """The normalised bytes of a block of texts, with per-text ``offsets``.

    ``origins`` maps each byte to the offset in its source text of the character or rule match that
    produced it. ``ends`` holds, for each text, the source end offset of its last normalised byte.
    """

    data: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class Normalizer:
    """A model's text normaliser. ``charmap`` is its precompiled character map and may be empty.

    Spaces are not escaped, and the SentencePiece whitespace marker is converted to a space.
    """

    charmap: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    def __call__(self, texts: pa.Array) -> Normalized:
        source, source_offsets = to_bytes(texts)
        data, origins = self._apply_rules(source, source_offsets)
        if self.remove_extra_whitespaces:
            data, origins = _collapse_spaces(data, origins, source_offsets)
        data, origins = _replace_space_marks(data, origins)
        ends = source_offsets[1:]
        if self.remove_extra_whitespaces:
            data, origins, ends = _strip_trailing_spaces(data, origins, source_offsets)

        offsets = np.searchsorted(origins, source_offsets.astype(origins.dtype))
        origins = origins - np.repeat(
            source_offsets[:-1].astype(origins.dtype), np.diff(offsets)
        )
        ends = ends - source_offsets[:-1]
        if self.add_dummy_prefix:
            has_bytes = np.diff(offsets) > 0
            prefixed = (
                has_bytes
                if self.remove_extra_whitespaces
                else np.diff(source_offsets) > 0
            )
            first_origins = ends.copy()
            first_origins[has_bytes] = origins[offsets[:-1][has_bytes]]
            data = np.insert(data, offsets[:-1][prefixed], SPACE)
            origins = np.insert(
                origins, offsets[:-1][prefixed], first_origins[prefixed]
            )
            offsets[1:] += np.cumsum(prefixed)
        return Normalized(data, offsets, origins, ends)

    def _apply_rules(
        self, source: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the longest matching rule from left to right, copying unmatched characters."""
        starts = np.flatnonzero(source & 0xC0 != 0x80).astype(np.int32)
        char_bytes = np.diff(starts, append=np.int32(len(source)))
        if not self.charmap:
            return source, np.repeat(starts, char_bytes)

        trie_bytes = int.from_bytes(self.charmap[:4], "little")
        trie = np.frombuffer(self.charmap, "<u4", trie_bytes // 4, 4)
        replacements = np.frombuffer(self.charmap, np.uint8, offset=4 + trie_bytes)
        text_ends = offsets[np.searchsorted(offsets, starts, "right")]
        match_bytes, targets = _longest_prefixes(trie, source, starts, text_ends)

        # A multi-character match takes precedence over any match that starts inside it.
        applies = np.ones(len(starts), bool)
        multichar = np.flatnonzero(match_bytes > char_bytes)
        for i, end in zip(
            multichar,
            np.searchsorted(starts, (starts + match_bytes)[multichar]),
            strict=True,
        ):
            if applies[i]:
                applies[i + 1 : end] = False

        terminators = np.flatnonzero(replacements == 0)
        target_bytes = terminators[np.searchsorted(terminators, targets)] - targets
        lengths = np.where(match_bytes, target_bytes, char_bytes)[applies]
        copy_from = np.where(match_bytes, len(source) + targets, starts)[applies]
        data = np.concatenate([source, replacements])[concat_ranges(copy_from, lengths)]
        return data, np.repeat(starts[applies], lengths)


def _longest_prefixes(
    trie: np.ndarray, source: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length (0 if no match) and value of the longest key at each start offset.

    The lookup is vectorised over all starts. The trie is a double array: each unit stores its label
    in the low byte, an end-of-key flag in bit 8, and its child offset above bit 9. If bit 9 is set,
    the offset is multiplied by 256. A unit with the top bit set stores a value instead.
    """

    def get_child_bases(nodes: np.ndarray) -> np.ndarray:
        units = trie[nodes]
        return nodes ^ ((units >> 10) << ((units & 0x200) >> 6))

    lengths, values = np.zeros((2, len(starts)), np.int64)
    active = np.arange(len(starts))
    bases = get_child_bases(np.zeros_like(active))
    depth = 0
    while len(active):
        labels = source[starts[active] + depth]
        nodes, depth = bases ^ labels, depth + 1
        exists = trie[nodes] & 0x800000FF == labels
        active, nodes = active[exists], nodes[exists]
        bases = get_child_bases(nodes)
        is_key = trie[nodes] & 0x100 > 0
        lengths[active[is_key]] = depth
        values[active[is_key]] = trie[bases[is_key]] & 0x7FFFFFFF
        in_bounds = starts[active] + depth < limits[active]
        active = active[in_bounds]
        bases = bases[in_bounds]
    return lengths, values


def _collapse_spaces(
    data: np.ndarray, origins: np.ndarray, source_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop leading spaces and spaces that extend a run started by an earlier source character."""
    is_space = data == SPACE
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[np.searchsorted(origins, source_offsets)] = True
    is_run_start = is_text_start[:-1] | ~np.roll(is_space, 1)
    run_start = np.maximum.accumulate(np.arange(len(data)) * is_run_start)
    keep_mask = ~is_space | (
        ~is_text_start[run_start] & (origins[run_start] == origins)
    )
    return data[keep_mask], origins[keep_mask]


def _replace_space_marks(
    data: np.ndarray, origins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first, second, third = SPACE_MARK.encode()
    marks = np.flatnonzero(data == first)
    marks = marks[(data[marks + 1] == second) & (data[marks + 2] == third)]
    if not len(marks):
        return data, origins
    data = data.copy()
    data[marks] = SPACE
    continuation_indexes = np.concatenate([marks + 1, marks + 2])
    return np.delete(data, continuation_indexes), np.delete(
        origins, continuation_indexes
    )


def _strip_trailing_spaces(
    data: np.ndarray, origins: np.ndarray, source_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop trailing spaces and also return the source end offset of each trimmed text."""
    offsets = np.searchsorted(origins, source_offsets)
    non_space_ends = np.append(0, np.flatnonzero(data != SPACE) + 1)
    last_ends = non_space_ends[
        np.searchsorted(non_space_ends, offsets[1:], "right") - 1
    ]
    cutoffs = np.maximum(last_ends, offsets[:-1])
    ends = np.where(
        cutoffs < offsets[1:], np.append(origins, 0)[cutoffs], source_offsets[1:]
    )
    trailing = concat_ranges(cutoffs, offsets[1:] - cutoffs)
    return np.delete(data, trailing), np.delete(origins, trailing), ends
