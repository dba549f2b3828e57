"""Tokenise a block of texts into 64-bit word hashes without creating a Python object per word."""

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa

from vanehouse.llm.arrays import (
    LOW_BYTE_MASKS,
    mix64,
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    to_bytes,
)

_SPACE = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that maps ``separators`` to spaces and lower-cases A-Z."""
    separators = set(separators)
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


SPLIT_AT_WHITE_SPACE = build_translation_table(b" \t\n\v\f\r")
SPLIT_AT_PUNCTUATION = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class Words:
    """The words of a block of texts, stored in flat arrays.

    Text ``i`` has ``counts[i]`` words, from ``offsets[i]`` up to ``offsets[i + 1]``.
    ``hashes`` and ``lengths`` hold each word's hash and length in bytes.
    """

    def __init__(
        self, texts: pa.Array, translation_table: bytes = SPLIT_AT_WHITE_SPACE
    ):
        data, byte_offsets = to_bytes(texts)
        padded = np.insert(data, byte_offsets, _SPACE)
        normalised = np.frombuffer(
            padded.tobytes().translate(translation_table), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(normalised != _SPACE)) + 1
        self._starts = boundaries[::2].copy()
        self._text_starts = byte_offsets + np.arange(1, len(byte_offsets) + 1)
        self.lengths = boundaries[1::2] - self._starts
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.offsets)
        self._numbers = sliding_uint64_view(normalised)
        self.hashes = _hash_bytes(self._numbers, self._starts, self.lengths)

    def stems(self, n_bytes: int) -> np.ndarray:
        """Hash each word truncated to ``n_bytes``, as a language-independent form of stemming."""
        return _hash_bytes(
            self._numbers, self._starts, np.minimum(self.lengths, n_bytes)
        )

    def of_text(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def byte_span(
        self, text_index: int, first_word: int, end_word: int
    ) -> tuple[int, int]:
        """Return the byte range, within a text, of its words ``first_word:end_word``."""
        first = self.offsets[text_index] + first_word
        last = self.offsets[text_index] + end_word - 1
        start = self._starts[first]
        end = self._starts[last] + self.lengths[last]
        return int(start - self._text_starts[text_index]), int(
            end - self._text_starts[text_index]
        )

    def shingles(
        self, size: int, whole_if_shorter: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles in text order, and per-text offsets.

        With ``whole_if_shorter``, a text with fewer words (but at least one) becomes one shingle.
        """
        sizes = np.clip(self.counts, 1, size) if whole_if_shorter else size
        n_shingles = np.maximum(self.counts - sizes + 1, 0)
        starts = concat_ranges(self.offsets[:-1], n_shingles)
        lengths = np.repeat(sizes, n_shingles) if whole_if_shorter else size
        return self.runs(starts, lengths), lengths_to_offsets(n_shingles)

    def runs(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash the word sequences beginning at ``starts``, which are indices across all texts."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Rolling hash prefix sums and inverse powers, for hashing any word sequence in O(1)."""

        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(self.hashes), base, np.uint64))

        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * compute_powers(_HASH_MULTIPLIER), out=prefix_sums[1:])
        return prefix_sums, compute_powers(pow(_HASH_MULTIPLIER, -1, 1 << 64))


def _hash_bytes(
    uint64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans by summing their 8-byte chunks, each mixed with the remaining length."""

    def hash_chunks(positions: np.ndarray, bytes_remaining: np.ndarray) -> np.ndarray:
        content = (
            uint64_view[positions] & LOW_BYTE_MASKS[np.minimum(bytes_remaining, 8)]
        )
        return mix64(
            content + bytes_remaining.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    extra_hashes = hash_chunks(starts[span_ids] + offsets, lengths[span_ids] - offsets)
    hashes[long_spans] += np.add.reduceat(
        extra_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
    )
    return hashes
