"""SentencePiece encoding and decoding, with piece offsets into the original text.

Span labels, redactions and loss masks refer to the stored text, not the normalised text. The
encoder therefore runs its own normalisation, tracking each byte's source offset, segments the
result with the model's vocabulary, and maps the pieces back through that alignment. The ids match
those of the sentencepiece library, without BOS/EOS ids and without sampling.

All three operators are narrow transformations: they need no shuffle and hold one block of texts in
memory at a time.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, transform, when
from sentencepiece import SentencePieceProcessor

from vanehouse.llm.arrays import (
    iter_blocks,
    from_bytes,
    from_flat,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
    to_flat,
)
from vanehouse.llm.columns import with_fields
from vanehouse.llm.normalizer import SPACE, SPACE_MARK, Normalized
from vanehouse.llm.piece_model import PieceModel

# Aligning and segmenting a block uses about 50 times its size in memory.
_BLOCK_BYTES = 1 << 20


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each full text, adding ``ids`` and ``boundaries`` (one longer than ``ids``).

    Piece ``i`` covers the UTF-8 bytes from ``boundaries[i]`` up to ``boundaries[i + 1]``. If one
    character produces several pieces, the last gets its span and the others get empty spans. A null
    or empty text has no ids and the boundaries ``[0]``. Invalid UTF-8 is first replaced by U+FFFD.
    All rows (including duplicates) and other columns are preserved, so empty input gives empty
    output.
    """
    return _with_pieces(documents, model, and_back=False)


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    A null array decodes to an empty string. Null and out-of-vocabulary ids map to the unknown id.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = SentencePieceProcessor(model_proto=model.proto)
        for ids in batches:
            yield _decode(decoder, *to_flat(ids))

    unk_id = SentencePieceProcessor(model_proto=model.proto).unk_id()
    max_id = len(model.piece_bytes) - 1
    valid_ids = transform(
        "ids", lambda i: when(i.between(0, max_id), i).otherwise(unk_id)
    )
    return df.withColumn("decoded", decode_batches(valid_ids))


def round_trip(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Run ``decode(encode(...))`` in one Python worker, to audit lossy tokenization."""
    return _with_pieces(documents, model, and_back=True)


def _with_pieces(documents: DataFrame, model: PieceModel, and_back: bool) -> DataFrame:
    fields = ["ids array<int>", "boundaries array<int>", *["decoded string"] * and_back]

    @arrow_udf(", ".join(fields))
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = SentencePieceProcessor(model_proto=model.segmenter_proto())
        decoder = SentencePieceProcessor(model_proto=model.proto)
        for texts in iter_blocks(batches, _BLOCK_BYTES):
            normalized = model.normalizer(texts)
            ids, starts = _segment(normalized, model, segmenter)
            offsets = np.searchsorted(starts, normalized.offsets)
            boundaries = np.insert(
                normalized.origins[starts], offsets[1:], normalized.ends
            )
            yield struct_array(
                ids=from_flat(ids, offsets),
                boundaries=from_flat(boundaries, offsets + np.arange(len(offsets))),
                **({"decoded": _decode(decoder, ids, offsets)} if and_back else {}),
            )

    return with_fields(documents, encode_batches(make_valid_utf8("text")))


def _segment(
    normalized: Normalized, model: PieceModel, segmenter: SentencePieceProcessor
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's piece ids and start byte offsets. Duplicate words are segmented once."""
    is_boundary = np.zeros(len(normalized.data) + 1, bool)
    if model.splits_at_words:
        is_space = normalized.data == SPACE
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[normalized.offsets] = True
    chunks = from_bytes(
        normalized.data, np.flatnonzero(is_boundary)
    ).dictionary_encode()
    distinct_chunks = (
        chunks.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    )

    encoded = segmenter.encode(distinct_chunks, num_threads=1)
    n_ids = np.fromiter(map(len, encoded), np.int64, len(encoded))
    id_offsets = lengths_to_offsets(n_ids)
    ids = np.fromiter(chain.from_iterable(encoded), np.int32, id_offsets[-1])
    lengths = model.piece_bytes[ids]

    # The length of an unknown piece is only available from its surface form.
    unk_indexes = np.flatnonzero(ids == segmenter.unk_id())
    for chunk_index in np.unique(np.searchsorted(id_offsets, unk_indexes, "right") - 1):
        surfaces = segmenter.encode_as_pieces(distinct_chunks[chunk_index])
        lengths[id_offsets[chunk_index] : id_offsets[chunk_index + 1]] = [
            len(surface.replace(SPACE_MARK, " ").encode()) for surface in surfaces
        ]

    chunk_indexes = chunks.indices.to_numpy()
    piece_indexes = concat_ranges(id_offsets[chunk_indexes], n_ids[chunk_indexes])
    return ids[piece_indexes], lengths_to_offsets(lengths[piece_indexes])[:-1]


def _decode(
    decoder: SentencePieceProcessor, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    sequences = (ids[start:end].tolist() for start, end in pairwise(offsets))
    return pa.array(
        [decoder.decode(seq) if seq else "" for seq in sequences], pa.string()
    )
