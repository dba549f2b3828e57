"""A compact shuffle that groups all occurrences of each hashed word sequence.

A corpus has about as many shingles as words, so one Spark row per shingle would be several times
larger than the text. Each block of texts therefore emits one row per hash bucket, with postings
packed into the smallest byte width that fits their range. At terabyte scale there are more buckets
than postings per block, so the shuffle runs in multiple passes, like a radix sort, to keep rows
densely packed.

Key statistics (``Census``) are first collected over all texts. They determine the bucket count and
identify hot keys, which could overload a single bucket. Hot keys are salted to spread their
postings across all buckets.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    inline,
    lit,
    log2,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from vanehouse.llm.arrays import (
    LOW_BYTE_MASKS,
    iter_blocks,
    from_bytes,
    from_flat,
    groups,
    mix64,
    sliding_uint64_view,
    lengths_to_offsets,
    argsort_by_keys,
    run_offsets,
    struct_array,
    to_bytes,
)
from vanehouse.session import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
TALLY = "struct<n_postings: long, frequent: array<struct<key: long, n: long>>>"
_PACKED = "struct<base: long, width: long, data: binary>"

MIN_POPULARITY = 1_000
MAX_POPULAR_KEYS = 1 << 19
_FREQUENT_IN_BLOCK = 4
_MIN_BUCKETS = 1 << 10
_POSTINGS_PER_BUCKET = 1 << 20
# Maximum number of rows that a block's postings are split into per pass.
MAX_FAN_OUT = 1 << 13
# The high bits of a hash select its bucket, and these low bits identify the key within it.
KEY_BITS = np.uint64((1 << 48) - 1)
_SIEVE_SIZE = 1 << 22

Postings = dict[str, np.ndarray]


def tally(hashes: np.ndarray) -> pa.StructArray:
    """Return one block's posting count and frequent key counts as a single ``TALLY`` struct."""
    keys = np.sort(hashes & KEY_BITS).view(np.int64)
    runs = run_offsets(keys)
    counts = np.diff(runs)
    is_frequent = counts >= _FREQUENT_IN_BLOCK
    frequent = struct_array(key=keys[runs[:-1][is_frequent]], n=counts[is_frequent])
    frequent_list = from_flat(frequent, np.array([0, len(frequent)]))
    return struct_array(n_postings=np.array([len(keys)]), frequent=frequent_list)


@dataclass(frozen=True)
class Census:
    """The bucket count and up to ``MAX_POPULAR_KEYS`` sorted hot ``keys`` with their ``counts``.

    The counts are lower bounds. They affect load balancing only, never results.
    """

    n_buckets: int
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, stats: DataFrame) -> "Census":
        """Aggregate a materialised ``tally`` column, ignoring nulls."""
        n_postings = stats.agg(F.sum("tally.n_postings")).first()[0] or 0
        totals = (
            stats.select(inline("tally.frequent"))
            .groupBy("key")
            .agg(F.sum("n").alias("n"))
        )
        level = floor(4 * log2("n")).alias("level")
        candidates = totals.where(col("n") >= MIN_POPULARITY).select("key", "n", level)
        # Pick the cutoff from a histogram. A top-k this large would send every key to one task.
        histogram = sorted(candidates.groupBy("level").count().collect(), reverse=True)
        n_levels = np.searchsorted(
            np.cumsum([n for _, n in histogram]), MAX_POPULAR_KEYS, "right"
        )
        is_hot = col("level").isin([row.level for row in histogram[:n_levels]])
        hot_keys = candidates.where(is_hot).toArrow().sort_by("key")
        n_buckets = max(_MIN_BUCKETS, n_postings // _POSTINGS_PER_BUCKET)
        return cls(n_buckets, hot_keys["key"].to_numpy(), hot_keys["n"].to_numpy())

    def popularity(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each hot key and 0 for all other keys."""
        prefilter = np.zeros(_SIEVE_SIZE, bool)
        prefilter[self.keys & (_SIEVE_SIZE - 1)] = True
        candidates = np.flatnonzero(prefilter[keys & (_SIEVE_SIZE - 1)])
        positions = np.searchsorted(self.keys[:-1], keys[candidates])
        counts = np.zeros(len(keys), np.int64)
        counts[candidates] = self.counts[positions] * (
            self.keys[positions] == keys[candidates]
        )
        return counts


@dataclass(frozen=True)
class PackedShuffle:
    """Buckets postings with the integer fields ``names``, packing many postings per row."""

    names: Sequence[str]
    n_buckets: int

    @property
    def schema(self) -> str:
        """The schema of the rows returned by ``pack``."""
        return _packed_schema(self.names, pass_spans(self.n_buckets)[0])

    def pack(self, postings: Postings, hashes: np.ndarray) -> pa.RecordBatch:
        """Assign ``postings`` to buckets by their ``hashes`` and pack them into rows."""
        scaled = (hashes >> np.uint64(32)) * np.uint64(self.n_buckets)
        buckets = (scaled >> np.uint64(32)).view(np.int64)
        fields = {name: postings[name] for name in self.names}
        return _pack_postings(fields, buckets, pass_spans(self.n_buckets)[0])

    def unpack(self, batch: pa.RecordBatch) -> Postings:
        """Decode rows produced by ``pack`` back into postings."""
        return {name: _unpack(batch[name]) for name in self.names}


def map_buckets(
    shuffle: PackedShuffle,
    packed_df: DataFrame,
    reduce_fn: Callable[[Postings], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Shuffle ``packed_df`` by bucket and apply ``reduce_fn`` to each bucket's postings."""

    def repack(
        span: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _packed_lengths(batch["further"])
            for start, end in pairwise(
                run_offsets(counts.cumsum() // _POSTINGS_PER_BUCKET)
            ):
                chunk = batch[start:end]
                bases = np.repeat(chunk["bucket"].to_numpy(), counts[start:end])
                yield _pack_postings(
                    shuffle.unpack(chunk), bases + _unpack(chunk["further"]), span
                )

    def reduce_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "bucket"):
            for start, end in pairwise(run_offsets(batch["bucket"].to_numpy())):
                yield from reduce_fn(shuffle.unpack(batch[start:end]))

    first_span, *remaining_spans = pass_spans(shuffle.n_buckets)
    df = packed_df.select(
        "bucket", *shuffle.names, *(["further"] if remaining_spans else [])
    )
    df = _shuffle_packed_rows(df, shuffle.n_buckets, first_span)
    for span in remaining_spans:
        df = df.mapInArrow(partial(repack, span), _packed_schema(shuffle.names, span))
        df = _shuffle_packed_rows(df, shuffle.n_buckets, span)
    return df.mapInArrow(reduce_buckets, schema)


def map_reduce_postings(
    texts: DataFrame,
    key_stats: Census,
    fields: Sequence[str],
    map_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, Postings]],
    reduce_fn: Callable[[Postings], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Map ``texts`` to postings, shuffle them, and apply ``reduce_fn`` to each bucket.

    ``map_fn`` converts a block of rows to hashes and their integer ``fields``. ``reduce_fn``
    receives the deduplicated postings with their ``key`` and ``popularity``, sorted by key and then
    by the fields. It only receives keys that occur more than once: all of a key's postings in one
    call, or a subset if the key is hot.
    """
    names = ["key", *fields]
    shuffle = PackedShuffle(names, key_stats.n_buckets)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, BLOCK_BYTES):
            hashes, postings = map_fn(block)
            if not len(hashes):
                continue
            postings["key"] = (hashes & KEY_BITS).view(np.int64)
            hot = np.flatnonzero(key_stats.popularity(postings["key"]))
            for name in fields:
                hashes[hot] = mix64(hashes[hot] + postings[name][hot].view(np.uint64))
            is_new = ~_find_duplicates(hashes, hot)
            yield shuffle.pack(
                {name: postings[name][is_new] for name in names}, hashes[is_new]
            )

    def reduce_bucket(postings: Postings) -> Iterator[pa.RecordBatch]:
        postings["popularity"] = key_stats.popularity(postings["key"])
        repeated = np.flatnonzero(
            _is_repeated(postings["key"]) | postings["popularity"]
        )
        order = repeated[argsort_by_keys(*(postings[name][repeated] for name in names))]
        order = order[run_offsets(*(postings[name][order] for name in names))[:-1]]
        if len(order):
            yield reduce_fn({name: values[order] for name, values in postings.items()})

    return map_buckets(
        shuffle, texts.mapInArrow(map_partition, shuffle.schema), reduce_bucket, schema
    )


def pass_spans(n_buckets: int) -> list[int]:
    """Return the number of adjacent buckets grouped in each shuffle pass. The last is always 1."""
    n_passes = next(n for n in count(1) if MAX_FAN_OUT**n >= n_buckets)
    fan_out = math.ceil(n_buckets ** (1 / n_passes))
    return [fan_out**n for n in reversed(range(n_passes))]


def _packed_schema(names: Sequence[str], span: int) -> str:
    packed = [*names, "further"] if span > 1 else names
    return ", ".join(["bucket long", *(f"{name} {_PACKED}" for name in packed)])


def _pack_postings(
    postings: Postings, buckets: np.ndarray, span: int
) -> pa.RecordBatch:
    """Pack postings into one row per group of ``span`` buckets.

    ``bucket`` is the group's first bucket, and ``further`` is each posting's offset from it.
    """
    group_ids = buckets // span
    if span > 1:
        postings = postings | {"further": buckets % span}
    ranks = group_ids - _min_or_zero(group_ids)
    order = np.argsort(
        ranks.astype(np.min_scalar_type(ranks.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(group_ids[order])
    packed = {name: _pack(values[order], offsets) for name, values in postings.items()}
    return pa.record_batch({"bucket": group_ids[order[offsets[:-1]]] * span, **packed})


def _shuffle_packed_rows(packed_df: DataFrame, n_buckets: int, span: int) -> DataFrame:
    """Repartition ``packed_df`` and sort each partition by bucket.

    A multi-bucket span gets a proportional share of the tasks, and a single bucket gets one task.
    The source partition id selects among them, so a retried task routes each posting the same way
    regardless of input order.
    """
    n_tasks = get_shuffle_partitions(packed_df.sparkSession)
    n_splits = math.ceil(n_tasks * span / n_buckets) if span > 1 else 1
    partition_id = (
        expr(f"bucket div {span}") * n_splits + col("sender") % n_splits
    ) % n_tasks
    return (
        packed_df.withColumn("sender", spark_partition_id() if n_splits > 1 else lit(0))
        .repartitionById(n_tasks, partition_id.cast("int"))
        .drop("sender")
        .sortWithinPartitions("bucket")
    )


def _find_duplicates(hashes: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    """Return a mask of duplicates among ``indexes``, by hash, excluding each first occurrence."""
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[indexes] = True
    is_duplicate[indexes[np.unique(hashes[indexes], return_index=True)[1]]] = False
    return is_duplicate


def _is_repeated(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated = np.zeros(len(keys), bool)
    repeated[order[duplicates]] = repeated[order[duplicates + 1]] = True
    return repeated


def _min_or_zero(values: np.ndarray) -> int:
    return values.min() if len(values) else 0


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    """Encode each list as deltas from the overall minimum, in the smallest byte width that fits."""
    base = _min_or_zero(values)
    deltas = (values - base).astype("<u8")
    width = max(1, (int(deltas.max(initial=0)).bit_length() + 7) // 8)
    data = np.ndarray(len(values), f"V{width}", deltas, strides=8).copy().view(np.uint8)
    ones = np.ones(len(offsets) - 1, np.int64)
    lists = from_bytes(data, offsets * width)
    return struct_array(base=base * ones, width=width * ones, data=lists)


def _packed_lengths(packed: pa.StructArray) -> np.ndarray:
    return (
        np.diff(to_bytes(packed.field("data"))[1]) // packed.field("width").to_numpy()
    )


def _unpack(packed: pa.StructArray) -> np.ndarray:
    data = to_bytes(packed.field("data"))[0]
    counts = _packed_lengths(packed)
    widths = np.repeat(packed.field("width").to_numpy(), counts)
    deltas = (
        sliding_uint64_view(data)[lengths_to_offsets(widths)[:-1]]
        & LOW_BYTE_MASKS[widths]
    )
    return deltas.view(np.int64) + np.repeat(packed.field("base").to_numpy(), counts)
