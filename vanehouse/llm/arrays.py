"""NumPy helpers for tasks that process one Arrow batch at a time.

Variable-length lists are stored as a flat values array plus *offsets*: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

# The mask at index n selects the lowest n bytes of a 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list with a ``ufunc`` such as ``np.add``. Empty lists reduce to 0."""
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    reduced = ufunc.reduceat(values, offsets[nonempty_indices])
    result = np.zeros(len(offsets) - 1, reduced.dtype)
    result[nonempty_indices] = reduced
    return result


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def argsort_by_keys(*keys: np.ndarray) -> np.ndarray:
    """Return indices that sort rows lexicographically by int64 ``keys``. The sort is not stable.

    Keys are packed into one composite key, which sorts much faster. Dense ranks replace the values
    where needed to avoid overflow.
    """

    def dense_rank(values: np.ndarray) -> tuple[np.ndarray, int]:
        distinct, inverse = np.unique(values, return_inverse=True)
        return inverse, len(distinct)

    packed = np.zeros(len(keys[0]), np.int64)
    packed_range = 1
    for key in keys if len(packed) else ():
        key_min = int(key.min())
        key_range = int(key.max()) - key_min + 1
        if key_range * len(key) >> 63:
            (key, key_range), key_min = dense_rank(key), 0
        if packed_range * key_range >> 63:
            packed, packed_range = dense_rank(packed)
        packed = packed * key_range + (key - key_min)
        packed_range = packed_range * key_range
    return np.argsort(packed)


def distinct_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's sorted distinct values, their offsets, and their occurrence counts."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.searchsorted(run_starts, offsets),
        np.diff(run_starts),
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of ``data``, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric Arrow list array into values and offsets, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def from_flat(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. Inverse of ``to_flat``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_blocks[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], block_bytes: int = BLOCK_BYTES
) -> Iterator[Rows]:
    """Split text arrays, or batches with a ``text`` column, into blocks of about ``block_bytes``.

    A block exceeds the target by less than the size of one text. Spark sizes batches by row count,
    but the memory needed to process them scales with their size in bytes.
    """
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
            :-1
        ]
        boundaries = run_offsets(starts // block_bytes).tolist()
        for start, end in pairwise(boundaries):
            yield batch.slice(start, end - start)
    release_memory()


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the numeric ``key`` so that no group spans multiple batches.

    Only the groups at batch boundaries are copied.
    """
    buffered, last_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        head_end = int(np.searchsorted(keys, last_key, "right")) if buffered else 0
        tail_start = int(np.searchsorted(keys, keys[-1]))
        last_key = keys[-1]
        if head_end == len(keys):
            buffered.append(batch)
            continue
        if buffered:
            yield pa.concat_batches([*buffered, batch[:head_end]])
        buffered = [pa.concat_batches([batch[tail_start:]])]
        if head_end < tail_start:
            yield batch[head_end:tail_start]
    if buffered:
        yield pa.concat_batches(buffered)
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS after a task has consumed its input.

    Spark reuses Python workers, whose allocators would otherwise retain their peak memory for the
    rest of the job.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
