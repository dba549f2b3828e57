"""Remove exact and near-duplicate passages that already appear in an earlier document.

1. *Seeds* are hashed word n-grams. Long seeds, sampled by winnowing (Schleimer et al., 2003),
   locate the first occurrence of an exact duplicate. Short seeds start at every word, so some of
   them survive between the edits of any passage.
2. A long seed is joined to its first occurrence, and a short seed to all earlier occurrences. For
   *hot* (frequent) seeds, the context of each occurrence is compared first, and one source that
   shares a passage is kept. The number of matches is thus linear in the number of duplicates
   rather than quadratic.
3. The matches between a document and one source are chained in order, with gap costs.
4. Each chain is aligned with an excerpt of its source to find the exact passage boundaries.

Texts are never truncated, and no seed is dropped for being frequent.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from vanehouse.llm.arrays import (
    iter_blocks,
    from_bytes,
    from_flat,
    groups,
    mix64,
    lengths_to_offsets,
    argsort_by_keys,
    parent_indices,
    concat_ranges,
    reduce_lists,
    run_offsets,
    to_bytes,
    to_flat,
)
from vanehouse.llm.chaining import EXTENSION_WORDS, Alignment, Match, align, chains
from vanehouse.llm.columns import unique_column_name, with_derived
from vanehouse.llm.postings import (
    BLOCK_BYTES,
    KEY_BITS,
    TALLY,
    Census,
    PackedShuffle,
    Postings,
    map_buckets,
    map_reduce_postings,
    tally,
)
from vanehouse.llm.surroundings import SeedContexts, hash_seed_pairs
from vanehouse.llm.words import Words
from vanehouse.operators.joins import salted_join
from vanehouse.session import get_shuffle_partitions, written

# These two thresholds control how the work is distributed; neither drops any occurrence.
CROWD = 8
TILE_HOLDERS = 1 << 14
_HOLDERS_AT_ONCE = 1 << 12
_VETTED_AT_ONCE = 1 << 14
_POSTING_BYTES = 10
_SEEDS_PER_BUCKET = 1 << 19

# Seed types, used to tag matches and occurrences.
_SHORT, _LONG, _CROWDED = range(3)
# A seed shared with other documents: its position, partition count and whether to verify it.
_PLACE = np.dtype([("start", "<i4"), ("n_parts", "<i4"), ("is_due", "?")])

_DEALT = "tile long, doc_id long, start long, words binary, crowd long, settled boolean"
_TAGGED = ("doc_id", "source_id", "start", "source_start", "tag")
_VETTED = pa.schema(
    [
        *((name, pa.int64()) for name in (*_TAGGED[:-1], "crowd")),
        ("words", pa.binary()),
        ("leads", pa.list_(pa.int64())),
        ("needs_crowd", pa.bool_()),
    ]
)
_EXCERPT = ("source_id", "excerpt_start", "excerpt_end")
_CHAINS = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", *_EXCERPT)),
        (
            "matches",
            pa.list_(pa.struct([(name, pa.int64()) for name in Match._fields])),
        ),
    ]
)
_EXCERPTS = pa.schema(
    [*((name, pa.int64()) for name in _EXCERPT), ("words", pa.binary())]
)
_PASSAGE = pa.struct([(name, pa.int64()) for name in ("source_id", *Alignment._fields)])
_OUTCOME = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "passages": pa.list_(_PASSAGE),
        "rest": pa.binary(),
    }
)


@dataclass(frozen=True)
class PassageRule:
    """Thresholds that define a duplicate passage.

    A passage has at least ``min_words`` words and at most one edit per ``words_per_edit`` words.
    It begins and ends with ``seed_words`` unchanged words, so that unrelated words cannot pad a
    shorter duplicate. Every n-gram of that length is a seed; if the length is less than
    ``words_per_edit``, even evenly spaced edits leave seeds intact between them. Long seeds have
    ``min_words`` words, and one is sampled from every ``seed_window`` consecutive positions.
    """

    min_words: int = 40
    words_per_edit: int = 5
    seed_words: int = 4
    seed_window: int = 11

    @property
    def reach(self) -> int:
        """Maximum distance the source of a minimum-length passage extends past one of its seeds."""
        return self.min_words - self.seed_words + self.min_words // self.words_per_edit

    @property
    def least_span(self) -> int:
        """Minimum distance in the source between the starts of a passage's first and last seeds."""
        return self.min_words - self.seed_words - self.min_words // self.words_per_edit


def remove_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove passages from each ``text`` that also appear in a document with a lower ``doc_id``.

    Texts are split on ASCII whitespace, with A-Z lowercased. Adds ``n_words`` (before removal),
    ``n_removed`` and ``passages``. Each passage has a ``source_id``, its word span in both texts
    (zero-based, end-exclusive) and ``n_edits``. Passages from different sources may overlap.

    Texts without duplicate passages, including nulls, are unchanged. Rows that share a ``doc_id``
    are not matched against each other, and rows with a null ``doc_id`` are not matched at all. All
    rows and other columns are preserved, so empty input gives empty output. Texts are never
    truncated.
    """
    texts_df = documents.select("doc_id", "text")
    valid_df = texts_df.dropna().withColumn("doc_id", col("doc_id").cast("long"))
    has_unique_ids = (
        texts_df.groupBy("doc_id").count().dropna().where("count > 1").isEmpty()
    )
    with _eager_shuffle_cleanup(documents.sparkSession):
        shuffle, matches_df = _seed_matches(valid_df, rule)
        chain_fn = partial(_build_chains, rule, has_unique_ids)
        chains_df = written(
            map_buckets(shuffle, matches_df, chain_fn, from_arrow_schema(_CHAINS))
        )

    # Both joins with the texts are outer joins on the same key, so Spark shuffles the texts once.
    by_source = chains_df.groupBy(col("source_id").alias("doc_id"))
    spans_df = by_source.agg(collect_set(F.array(*_EXCERPT[1:])).alias("spans"))
    excerpts_df = (
        texts_df.join(spans_df.hint("shuffle_hash"), "doc_id", "left")
        .withColumn("text", when(col("spans").isNotNull(), col("text")))
        .mapInArrow(_extract_excerpts, from_arrow_schema(_EXCERPTS))
    )
    chains_col = unique_column_name(documents, "chains")
    chain = struct("source_id", "excerpt_start", "matches", "words")
    doc_chains_df = (
        salted_join(chains_df, excerpts_df, _EXCERPT, spread_by=["doc_id"])
        .groupBy("doc_id")
        .agg(collect_list(chain).alias(chains_col))
    )
    joined_df = documents.join(doc_chains_df.hint("shuffle_hash"), "doc_id", "left")

    @arrow_udf(from_arrow_type(_OUTCOME))
    def cut_passages(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for block in iter_blocks(
            pa.record_batch(list(pair), ["text", "chains"]) for pair in batches
        ):
            yield pa.array(_deduplicate_block(block, rule), _OUTCOME)

    def to_columns(result: Column) -> dict[str, Column]:
        stats = {field: result[field] for field in ("n_words", "n_removed", "passages")}
        return {"text": coalesce(result["rest"].cast("string"), "text"), **stats}

    return with_derived(joined_df, cut_passages("text", chains_col), to_columns).drop(
        chains_col
    )


def winnow(hashes: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of the minimum of each ``window`` consecutive hashes within a text."""

    def sliding_reduce(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        width = 1
        while step := min(width, window - width):
            values = ufunc(values[:-step], values[step:])
            width = width + step
        return values

    if len(hashes) < window:
        return np.zeros(0, np.int64)
    text_idx = parent_indices(offsets)
    minima = sliding_reduce(np.minimum, hashes)
    minima[text_idx[: len(minima)] != text_idx[window - 1 :]] = 0
    positions = np.flatnonzero(
        hashes == sliding_reduce(np.maximum, np.pad(minima, window - 1))
    )
    # In a text that repeats one word, every position ties. Keep only one per window.
    window_idx = (positions - offsets[text_idx[positions]]) // window
    return positions[
        run_offsets(text_idx[positions], window_idx, hashes[positions])[:-1]
    ]


def _seed_keys(hashes: np.ndarray, is_long: int) -> np.ndarray:
    # Rehash, because winnowed hashes are small and would skew toward the first buckets.
    return hashes * np.uint64(0xD1342543DE82EF96) | np.uint64(is_long)


def _seeds(rule: PassageRule, block: pa.RecordBatch) -> tuple[np.ndarray, Postings]:
    """Return each seed's key, document ID and start. The key's lowest bit flags long seeds."""
    words, postings = Words(block["text"]), []
    for is_long, size in enumerate((rule.seed_words, rule.min_words)):
        hashes, offsets = words.shingles(size)
        positions = (
            winnow(hashes, offsets, rule.seed_window)
            if is_long
            else np.arange(len(hashes))
        )
        text_idx = parent_indices(positions.searchsorted(offsets))
        keys = _seed_keys(hashes[positions], is_long)
        postings.append(
            (keys, block["doc_id"].to_numpy()[text_idx], positions - offsets[text_idx])
        )
    keys, doc_ids, starts = map(np.concatenate, zip(*postings, strict=True))
    return keys, {"doc_id": doc_ids, "start": starts}


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files once a step's result is written, without waiting for GC."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous = spark.conf.get(conf_key, "false")
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous)


def _seed_matches(
    texts_df: DataFrame, rule: PassageRule
) -> tuple[PackedShuffle, DataFrame]:
    """Return a shuffle keyed by document and its packed seed matches with earlier documents."""

    def count_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, BLOCK_BYTES):
            yield pa.record_batch({"tally": tally(_seeds(rule, block)[0])})

    counts_df = written(texts_df.mapInArrow(count_seeds, f"tally {TALLY}"))
    census = Census.of(counts_df)
    n_tasks = get_shuffle_partitions(texts_df.sparkSession)
    n_postings = counts_df.agg(F.sum("tally.n_postings")).first()[0] or 0
    shuffle = PackedShuffle(
        _TAGGED, n_tasks * (n_postings // (n_tasks * _SEEDS_PER_BUCKET) + 1)
    )
    mapper = partial(_seeds, rule)
    reducer = partial(_match_seeds, shuffle)
    schema = f"{shuffle.schema}, role string"
    packed_df = written(
        map_reduce_postings(
            texts_df, census, ["doc_id", "start"], mapper, reducer, schema
        )
    )

    positions_df = map_buckets(
        PackedShuffle(["doc_id", "start", "tag"], shuffle.n_buckets),
        packed_df.where("role = 'holder'"),
        partial(_shared_seed_positions, rule),
        "doc_id long, places binary",
    )
    verified_df = _match_hot_seeds(texts_df, positions_df, census, n_postings, rule)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(shuffle.unpack(batch)) for batch in batches)

    # A skewed long seed is spread across buckets, each with its own first occurrence. The census
    # bounds the number of such seeds, and therefore the broadcast size.
    schema = ", ".join(f"{name} long" for name in _TAGGED)
    skewed_df = written(packed_df.where("role = 'popular'").mapInArrow(unpack, schema))
    earliest_df = skewed_df.groupBy("tag").agg(
        F.min(struct("source_id", "source_start")).alias("first")
    )
    hot_matches_df = (
        skewed_df.join(broadcast(earliest_df), "tag", "left")
        .select("doc_id", "first.*", "start", lit(_LONG).cast("long").alias("tag"))
        .where("doc_id <> source_id")
        .unionByName(verified_df.withColumn("tag", lit(_CROWDED)))
        .coalesce(n_tasks)
    )
    packed_hot_df = hot_matches_df.mapInArrow(
        partial(_pack_matches, shuffle), shuffle.schema
    )
    return shuffle, packed_df.where("role = 'match'").drop("role").union(packed_hot_df)


def _match_seeds(shuffle: PackedShuffle, seeds: Postings) -> pa.RecordBatch:
    """Match ``seeds`` by key and pack the results by document, labeled with a ``role``.

    A ``match`` is fully resolved. A ``holder`` is an occurrence of a short seed shared with other
    documents. A ``popular`` row is a skewed long seed, tagged with its key, whose source is the
    first occurrence in this bucket only.
    """
    keys = seeds["key"]
    doc_ids = seeds["doc_id"]
    starts = seeds["start"]

    def pack_rows(
        role: str, row_idx: np.ndarray, src_idx: np.ndarray, tags: np.ndarray
    ):
        values = (
            doc_ids[row_idx],
            doc_ids[src_idx],
            starts[row_idx],
            starts[src_idx],
            tags[row_idx],
        )
        rows = shuffle.pack(dict(zip(_TAGGED, values, strict=True)), mix64(values[0]))
        return rows.append_column("role", pa.repeat(role, len(rows)))

    key_offsets = run_offsets(keys)
    doc_offsets = run_offsets(keys, doc_ids)
    key_idx = parent_indices(key_offsets)
    is_long = keys & 1 > 0
    is_skewed = seeds["popularity"] > 0
    key_starts = key_offsets[key_idx]
    key_ends = key_offsets[key_idx + 1]
    is_hot = ~is_long & (is_skewed | (key_ends - key_starts > CROWD))
    seed_types = np.select([is_long, is_hot], [_LONG, _CROWDED], _SHORT)
    n_earlier = doc_offsets[parent_indices(doc_offsets)] - key_starts
    n_rows = np.select([is_hot | is_skewed, is_long], [0, n_earlier > 0], n_earlier)
    shared_idx = np.flatnonzero(
        ~is_long & (is_skewed | (doc_ids[key_starts] != doc_ids[key_ends - 1]))
    )
    skewed_idx = np.flatnonzero(is_long & is_skewed)
    batches = [
        pack_rows(
            "match",
            np.arange(len(keys)).repeat(n_rows),
            concat_ranges(key_starts, n_rows),
            seed_types,
        ),
        pack_rows("holder", shared_idx, np.zeros_like(shared_idx), seed_types),
        pack_rows("popular", skewed_idx, key_starts[skewed_idx], keys),
    ]
    return pa.concat_batches(batches)


def _pack_matches(
    shuffle: PackedShuffle, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack matches for the shuffle, buffering batches to avoid many small packed rows."""

    def pack_batches(pending: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(pending)
        matches = {name: batch[name].to_numpy() for name in _TAGGED}
        return shuffle.pack(matches, mix64(matches["doc_id"]))

    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _SEEDS_PER_BUCKET:
            yield pack_batches(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield pack_batches(buffer)


def _shared_seed_positions(
    rule: PassageRule, holders: Postings
) -> Iterator[pa.RecordBatch]:
    """Yield the shared seed positions of each document that has a hot seed to verify.

    Passages begin and end with shared seeds. If the shared seeds around a hot seed span too few
    words, it cannot be part of a passage or of a passage's source.
    """
    order = argsort_by_keys(holders["doc_id"], holders["start"], holders["tag"])
    doc_ids, starts, seed_types = (
        holders[name][order] for name in ("doc_id", "start", "tag")
    )
    offsets = run_offsets(doc_ids)
    global_pos = (parent_indices(offsets) << 32) + starts
    first_pos = global_pos[global_pos.searchsorted(global_pos - rule.reach)]
    last_pos = global_pos[global_pos.searchsorted(global_pos + rule.reach, "right") - 1]
    positions = np.zeros(len(global_pos), _PLACE)
    positions["start"] = starts
    positions["is_due"] = (seed_types == _CROWDED) & (
        last_pos - first_pos >= rule.least_span
    )
    rows = pa.record_batch(
        {
            "doc_id": doc_ids[offsets[:-1]],
            "places": _to_binary_array(positions, offsets),
        }
    )
    yield rows.filter(reduce_lists(np.logical_or, positions["is_due"], offsets))


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return from_bytes(values.view(np.uint8), offsets * values.itemsize)


def _from_binary_array(
    array: pa.Array, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes(array)
    return data.view(kind), offsets // kind.itemsize


def _match_hot_seeds(
    texts_df: DataFrame,
    places: DataFrame,
    census: Census,
    n_postings: int,
    rule: PassageRule,
) -> DataFrame:
    """Match hot seed occurrences to earlier occurrences whose context shares a passage.

    Contexts are large, so seeds are processed in multiple passes, each shuffling about half as much
    data as the postings did. Occurrences of a skewed seed are split into salted partitions and
    matched within their own partition first. Only unmatched ones then search the other partitions.
    """
    n_tasks = get_shuffle_partitions(texts_df.sparkSession)
    schema = "doc_id long, words binary, places binary, n_due long"
    encoded_df = written(
        texts_df.join(places.hint("shuffle_hash"), "doc_id").mapInArrow(
            partial(_encode_hot_seed_texts, census, rule), schema
        )
    )
    bytes_per_pass = max(n_postings * _POSTING_BYTES // 2, n_tasks * BLOCK_BYTES)

    def verify_in_passes(
        n_rows: int, build_tiles: Callable[[int, int], DataFrame]
    ) -> DataFrame:
        n_turns = max(
            1,
            math.ceil(n_rows * 2 * (2 * rule.reach + rule.seed_words) / bytes_per_pass),
        )
        pass_dfs = (
            written(
                build_tiles(turn, n_turns)
                .repartition(n_tasks, "tile")
                .sortWithinPartitions("tile")
                .mapInArrow(partial(_vet, rule), from_arrow_schema(_VETTED))
            )
            for turn in range(n_turns)
        )
        return reduce(DataFrame.union, pass_dfs)

    def build_local_tiles(turn: int, n_turns: int) -> DataFrame:
        return encoded_df.mapInArrow(
            partial(_emit_seed_contexts, rule, turn, n_turns), _DEALT
        )

    verified_df = verify_in_passes(
        encoded_df.agg(F.sum("n_due")).first()[0] or 0, build_local_tiles
    )
    if (census.counts >= TILE_HOLDERS).any():
        tiles_df, n_rows = _build_fallback_tiles(verified_df.where("crowd IS NOT NULL"))
        if n_rows:
            fallback_df = verify_in_passes(
                n_rows, lambda turn, n: tiles_df.where(pmod("tile", n) == turn)
            )
            verified_df = verified_df.union(fallback_df)
    return verified_df.where("source_id IS NOT NULL").select(*_TAGGED[:-1])


def _build_fallback_tiles(holders: DataFrame) -> tuple[DataFrame, int]:
    """Return tiles pairing unmatched occurrences with all candidate sources, and a row estimate.

    A passage's source contains its first and last seeds. Unless both seeds are salted, the two
    occurrences share a candidate key in ``leads`` and are compared in that key's tile. This costs a
    few rows per occurrence, however frequent the seed. Comparing against all partitions is limited
    to rows flagged ``needs_crowd`` and to seeds for which it produces fewer rows.
    """

    def estimate_cross_rows(is_unmatched: Column) -> Column:
        n_unmatched = count_if(is_unmatched)
        n_resolved = count_if(~is_unmatched)
        unmatched_parts, resolved_parts = (
            ceil(n / TILE_HOLDERS) for n in (n_unmatched, n_resolved)
        )
        n_other_parts = greatest(unmatched_parts + resolved_parts - 1, lit(1))
        return n_unmatched * n_other_parts + n_resolved * unmatched_parts

    is_unmatched = col("source_id").isNull()
    n_keys = F.sum(F.size("leads"))
    costs_df = written(
        holders.groupBy("crowd").agg(
            estimate_cross_rows(is_unmatched).alias("by_parts"),
            (n_keys + estimate_cross_rows(is_unmatched & col("needs_crowd"))).alias(
                "by_leads"
            ),
        )
    )
    strategy_df = costs_df.select("crowd", expr("by_leads < by_parts").alias("is_led"))
    holders = holders.join(broadcast(strategy_df), "crowd", "left")
    key_tiles_df = holders.where("is_led").select(
        explode(array_distinct("leads")).alias("tile"),
        "doc_id",
        "start",
        "words",
        lit(None).cast("long").alias("crowd"),
        (~is_unmatched).alias("settled"),
    )
    cross_tiles_df = _build_cross_part_tiles(
        holders, "source_id IS NOT NULL OR is_led AND NOT needs_crowd"
    )
    n_rows = costs_df.agg(F.sum(least("by_parts", "by_leads"))).first()[0] or 0
    return key_tiles_df.union(cross_tiles_df), n_rows


def _build_cross_part_tiles(
    holders: DataFrame, settled: str = "source_id IS NOT NULL"
) -> DataFrame:
    """Build tiles that pair each unresolved occurrence with all occurrences of the same seed.

    ``settled`` is a SQL predicate for resolved rows. Unresolved rows fill the first partitions, and
    pairs of resolved partitions are skipped.
    """
    is_resolved = expr(settled)
    part_counts_df = holders.groupBy("crowd").agg(
        ceil(count_if(~is_resolved) / TILE_HOLDERS).alias("n_open"),
        ceil(count_if(is_resolved) / TILE_HOLDERS).alias("n_settled"),
    )
    n_open = col("n_open")
    n_settled = col("n_settled")
    salt = xxhash64("doc_id", "start")
    part = when(is_resolved, n_open + pmod(salt, n_settled)).otherwise(
        pmod(salt, n_open)
    )
    n_other_parts = when(is_resolved, n_open).otherwise(n_open + n_settled)
    # The census bounds the number of salted seeds, and therefore the broadcast size.
    return (
        holders.join(broadcast(written(part_counts_df.where("n_open > 0"))), "crowd")
        .withColumn("part", part)
        .withColumn("other", explode(sequence(lit(0), n_other_parts - 1)))
        .where("part <> other OR n_open + n_settled = 1")
        .select(
            expr("xxhash64(crowd, least(part, other), greatest(part, other))").alias(
                "tile"
            ),
            "doc_id",
            "start",
            "words",
            lit(None).cast("long").alias("crowd"),
            is_resolved.alias("settled"),
        )
    )


def _encode_hot_seed_texts(
    census: Census, rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as zero-padded 16-bit word hashes and set its seeds' partition counts."""
    for block in iter_blocks(batches):
        words, (positions, offsets) = Words(block["text"]), _from_binary_array(
            block["places"], _PLACE
        )
        text_idx = parent_indices(offsets)
        # Rows that share an ID also receive each other's positions, which may be out of bounds.
        in_bounds = positions["start"] + rule.seed_words <= words.counts[text_idx]
        positions = positions[in_bounds]
        text_idx = text_idx[in_bounds]
        hashes = words.runs(
            words.offsets[text_idx] + positions["start"], rule.seed_words
        )
        counts = census.popularity(
            (_seed_keys(hashes, is_long=False) & KEY_BITS).view(np.int64)
        )
        positions["n_parts"] = counts // TILE_HOLDERS + 1
        word_offsets = words.offsets + 2 * rule.reach * np.arange(len(words.offsets))
        padded = np.zeros(word_offsets[-1], np.uint16)
        padded[concat_ranges(word_offsets[:-1] + rule.reach, words.counts)] = (
            words.hashes % 0xFFFF + 1
        )
        offsets = np.searchsorted(text_idx, np.arange(len(word_offsets)))
        columns = {
            "doc_id": block["doc_id"],
            "words": _to_binary_array(padded, word_offsets),
            "places": _to_binary_array(positions, offsets),
            "n_due": np.bincount(text_idx[positions["is_due"]], minlength=len(block)),
        }
        yield pa.record_batch(columns)


def _emit_seed_contexts(
    rule: PassageRule, turn: int, n_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the context of each hot seed in pass ``turn``, with its key in ``crowd`` if salted.

    The context words are followed by two bits per seed: whether it is shared and whether salted.
    """
    width = 2 * rule.reach + rule.seed_words
    n_positions = 2 * rule.reach + 1
    renamed = (batch.rename_columns({"words": "text"}) for batch in batches)
    for block in iter_blocks(renamed):
        words, word_offsets = _from_binary_array(block["text"], np.dtype(np.uint16))
        positions, offsets = _from_binary_array(block["places"], _PLACE)
        text_idx = parent_indices(offsets)
        starts = positions["start"].astype(np.int64)
        ctx_starts = word_offsets[text_idx] + starts
        doc_ids = block["doc_id"].to_numpy()[text_idx]
        n_parts = positions["n_parts"]
        flags = np.zeros(2 * len(words), bool)
        flags[2 * (ctx_starts + rule.reach)] = True
        flags[2 * (ctx_starts[n_parts > 1] + rule.reach) + 1] = True
        to_verify = np.flatnonzero(positions["is_due"])
        keys, seed_starts = (
            np.zeros(len(to_verify), np.uint64),
            ctx_starts[to_verify] + rule.reach,
        )
        for step in range(rule.seed_words):
            keys = mix64(keys + words[seed_starts + step])
        is_in_pass = keys % n_turns == turn
        to_verify, keys = to_verify[is_in_pass], keys[is_in_pass]
        for start in range(0, len(to_verify), _HOLDERS_AT_ONCE):
            rows, seed_keys = (
                values[start : start + _HOLDERS_AT_ONCE] for values in (to_verify, keys)
            )
            salts = (
                mix64(doc_ids[rows] * 31 + starts[rows]).view(np.int64) % n_parts[rows]
            )
            contexts = sliding_window_view(words, width)[ctx_starts[rows]].view(
                np.uint8
            )
            bits = np.packbits(
                sliding_window_view(flags, 2 * n_positions)[2 * ctx_starts[rows]], 1
            )
            data = np.hstack([contexts, bits])
            columns = {
                "tile": (seed_keys + mix64(salts)).view(np.int64),
                "doc_id": doc_ids[rows],
                "start": starts[rows],
                "words": from_bytes(data, data.shape[1] * np.arange(len(rows) + 1)),
                "crowd": pa.array(seed_keys.view(np.int64), mask=n_parts[rows] == 1),
                "settled": np.zeros(len(rows), bool),
            }
            yield pa.record_batch(columns)


def _vet(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match each occurrence to an earlier one in the same tile that shares a passage with it.

    For salted seeds, the representative occurrence of each context is emitted with that context,
    even if it has no match.
    """
    thresholds = rule.min_words, rule.words_per_edit, rule.seed_words
    n_bytes = 2 * (2 * rule.reach + rule.seed_words)
    n_positions = 2 * rule.reach + 1
    for batch in groups(batches, "tile"):
        tiles, doc_ids, starts = (
            batch[name].to_numpy() for name in ("tile", "doc_id", "start")
        )
        data = to_bytes(batch["words"])[0].reshape(len(batch), -1)
        is_resolved = batch["settled"].to_numpy(zero_copy_only=False)
        is_salted = batch["crowd"].is_valid().to_numpy(zero_copy_only=False)
        seed_keys = batch["crowd"].fill_null(0).to_numpy()
        order = argsort_by_keys(tiles, doc_ids, starts)
        for start, end in pairwise(
            run_offsets(np.searchsorted(tiles, tiles) // _VETTED_AT_ONCE)
        ):
            rows = order[start:end]
            words = data[rows, :n_bytes].view(np.uint16)
            flags = np.unpackbits(data[rows, n_bytes:], 1, 2 * n_positions).view(bool)
            contexts = SeedContexts(
                tiles[rows], doc_ids[rows], words, *thresholds, flags[:, ::2]
            )
            sources = contexts.sources(is_resolved[rows])
            keep_context = is_salted[rows] & contexts.stands()
            out_idx = np.flatnonzero((sources >= 0) | keep_context)
            row_idx, src_idx, is_unmatched = (
                rows[out_idx],
                rows[sources[out_idx]],
                sources[out_idx] < 0,
            )
            columns = [
                column
                for values in (doc_ids, starts)
                for column in (
                    values[row_idx],
                    pa.array(values[src_idx], mask=is_unmatched),
                )
            ]
            passthrough = batch.select(["crowd", "words"]).take(
                pa.array(row_idx, mask=~keep_context[out_idx])
            )
            candidates = _build_candidate_keys(
                rule,
                seed_keys[rows[keep_context]],
                words[keep_context],
                flags[keep_context],
            )
            candidates = candidates.take(
                pa.array(
                    keep_context.cumsum()[out_idx] - 1, mask=~keep_context[out_idx]
                )
            )
            yield pa.record_batch(
                [*columns, *passthrough.columns, *candidates.columns], _VETTED
            )


def _build_candidate_keys(
    rule: PassageRule, seed_keys: np.ndarray, words: np.ndarray, marks: np.ndarray
) -> pa.RecordBatch:
    """Build keys from shared, unsalted seeds and flag rows where salted ones can span a passage."""
    is_salted = marks[:, 1::2]
    is_candidate = marks[:, ::2] & ~is_salted
    spans = is_salted.shape[1] - 1 - is_salted[:, ::-1].argmax(1) - is_salted.argmax(1)
    keys = from_flat(
        hash_seed_pairs(seed_keys, words, is_candidate).view(np.int64),
        lengths_to_offsets(is_candidate.sum(1)),
    )
    needs_full_scan = spans >= rule.min_words - rule.seed_words
    return pa.record_batch({"leads": keys, "needs_crowd": needs_full_scan})


def _build_chains(
    rule: PassageRule, has_unique_ids: bool, matches: Postings
) -> Iterator[pa.RecordBatch]:
    """Yield candidate match chains, each with the source excerpt span needed to align it.

    A passage starts and ends with a seed. A shorter chain, even a single seed, can be part of one
    only if nearby hot seeds, verified against some source, make up the rest. Short chains inside
    exact duplicates are pruned because they would never be aligned. This requires unique IDs, as
    the exact duplicate could otherwise belong to another row with the same ID.
    """
    lengths = np.where(matches["tag"] == _LONG, rule.min_words, rule.seed_words)
    seeds = np.array([*(matches[name] for name in _TAGGED[:-1]), lengths])
    is_verified = matches["tag"] == _CROWDED
    # Each tile of a skewed seed may have found a source. Keep only the earliest.
    verified = seeds[:, is_verified]
    verified = verified[:, argsort_by_keys(*verified[[0, 2, 1, 3]])]
    verified = verified[:, run_offsets(verified[0], verified[2])[:-1]]
    merged = _merge_overlapping(*np.hstack([seeds[:, ~is_verified], verified]))

    doc_ids = merged[run_offsets(merged[:, 0])[:-1], 0]
    hot_pos = (np.searchsorted(doc_ids, verified[0]) << 32) + verified[2]
    starts = (np.searchsorted(doc_ids, merged[:, 0]) << 32) + merged[:, 2]
    ends = starts + merged[:, -1]
    exact_idx = np.flatnonzero((merged[:, -1] >= rule.min_words) & has_unique_ids)
    exact_idx = exact_idx[starts[exact_idx].argsort()]
    covered_to = np.append(0, np.maximum.accumulate(ends[exact_idx]))

    def is_covered(span_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        is_inside = (
            span_ends
            <= covered_to[starts[exact_idx].searchsorted(span_starts, "right")]
        )
        return is_inside & (span_ends - span_starts < rule.min_words)

    n_nearby = hot_pos.searchsorted(ends + rule.reach) - hot_pos.searchsorted(
        starts - rule.reach
    )
    pair_offsets = run_offsets(merged[:, 0], merged[:, 1])
    span_starts = reduce_lists(np.minimum, starts, pair_offsets)
    span_ends = reduce_lists(np.maximum, ends, pair_offsets)
    is_candidate = (span_ends - span_starts >= rule.min_words) | (
        reduce_lists(np.add, n_nearby, pair_offsets) > 0
    )
    candidates = np.flatnonzero(is_candidate & ~is_covered(span_starts, span_ends))
    for batch_start in range(0, len(candidates), _HOLDERS_AT_ONCE):
        rows, spans = [], []
        for pair in candidates[batch_start : batch_start + _HOLDERS_AT_ONCE]:
            entries = merged[pair_offsets[pair] : pair_offsets[pair + 1]].tolist()
            base = int(starts[pair_offsets[pair]]) - entries[0][2]
            pair_matches = [Match(*entry[2:]) for entry in entries]
            for chain in (
                chains(pair_matches) if len(pair_matches) > 1 else [pair_matches]
            ):
                rows.append((*entries[0][:2], *_excerpt_span(chain), chain))
                spans.append(
                    (base + chain[0].start, base + chain[-1].start + chain[-1].length)
                )
        batch = pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_CHAINS)))
        yield batch.filter(~is_covered(*np.array(spans).T))


def _merge_overlapping(*columns: np.ndarray) -> np.ndarray:
    """Merge seeds that overlap or are adjacent in both texts, sorted by document and source."""
    doc_ids, source_ids, starts, source_starts, _ = columns
    shifts = source_starts - starts
    order = argsort_by_keys(doc_ids, source_ids, shifts, starts)
    rows = np.column_stack(columns)[order]
    # Offset each diagonal into a disjoint range so that one running maximum handles them all.
    diagonals = parent_indices(run_offsets(rows[:, 0], rows[:, 1], shifts[order]))
    global_starts = (diagonals << 32) + rows[:, 2]
    max_ends = np.maximum.accumulate(global_starts + rows[:, -1])
    first_idx = np.flatnonzero(global_starts > np.append(-1, max_ends[:-1]))
    lengths = (
        max_ends[np.append(first_idx[1:], len(rows)) - 1] - global_starts[first_idx]
    )
    return np.column_stack([rows[first_idx, :-1], lengths])


def _excerpt_span(chain: list[Match]) -> tuple[int, int]:
    """Return the source span around a chain, rounded outward so similar chains share an excerpt."""
    first = chain[0].source_start // EXTENSION_WORDS
    last = (chain[-1].source_start + chain[-1].length) // EXTENSION_WORDS
    return max(first - 1, 0) * EXTENSION_WORDS, (last + 2) * EXTENSION_WORDS


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batch.drop_null() for batch in batches):
        words, rows = Words(block["text"]), []
        for text_idx, source in enumerate(block.drop_columns("text").to_pylist()):
            hashes = words.of_text(text_idx).astype(np.uint32)
            rows += [
                (source["doc_id"], a, b, hashes[a:b].tobytes())
                for a, b in source["spans"]
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_EXCERPTS)))


def _struct_lists_to_python(lists: pa.Array) -> list[list[dict]]:
    """Convert Arrow struct lists to Python, field by field for speed. Nulls become empty lists."""
    structs = lists.flatten()
    columns = (
        (
            _struct_lists_to_python(field)
            if pa.types.is_nested(field.type)
            else field.to_numpy(False).tolist()
        )
        for field in structs.flatten()
    )
    names = structs.type.names
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    rows = [dict(zip(names, row, strict=True)) for row in zip(*columns, strict=True)]
    return [
        rows[start:end] for start, end in pairwise(lengths_to_offsets(lengths).tolist())
    ]


def _deduplicate_block(block: pa.RecordBatch, rule: PassageRule) -> Iterator[tuple]:
    words = Words(block["text"])
    raw_texts = block["text"].cast(pa.large_binary())
    for text_idx, doc_chains in enumerate(_struct_lists_to_python(block["chains"])):
        hashes = words.of_text(text_idx)
        passages, is_removed = (
            _find_passages(hashes, doc_chains, rule) if doc_chains else ([], None)
        )
        if not passages:
            yield len(hashes), 0, [], None
            continue
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        bounds = [
            0,
            *(pos for span in spans for pos in words.byte_span(text_idx, *span)),
            None,
        ]
        data = raw_texts[text_idx].as_py()
        deduped = b"".join(
            data[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
        yield len(hashes), int(is_removed.sum()), passages, deduped


def _find_passages(
    hashes: np.ndarray, doc_chains: list[dict], rule: PassageRule
) -> tuple[list[tuple], np.ndarray]:
    """Align a text's chains, longest first, keeping passages that remove at least one new word."""

    def get_span(chain: dict) -> tuple[int, int]:
        first = chain["matches"][0]
        last = chain["matches"][-1]
        return first["start"], last["start"] + last["length"]

    def sort_key(chain: dict) -> tuple:
        start, end = get_span(chain)
        source_start = chain["matches"][0]["source_start"]
        return start - end, chain["source_id"], start, source_start, chain["words"]

    text = hashes.astype(np.uint32).tolist()
    passages = []
    is_removed = np.zeros(len(text), bool)
    for chain in sorted(doc_chains, key=sort_key):
        if is_removed[slice(*get_span(chain))].all():
            continue
        source, offset = (
            np.frombuffer(chain["words"], np.uint32).tolist(),
            chain["excerpt_start"],
        )
        raw_matches = (Match(**match) for match in chain["matches"])
        matches = [
            match._replace(source_start=match.source_start - offset)
            for match in raw_matches
        ]
        alignments = align(text, source, matches, rule.words_per_edit, rule.seed_words)
        for start, end, *excerpt_span, n_edits in alignments:
            if end - start >= rule.min_words and not is_removed[start:end].all():
                is_removed[start:end] = True
                source_span = (pos + offset for pos in excerpt_span)
                passages.append((chain["source_id"], start, end, *source_span, n_edits))
    return sorted(passages, key=lambda passage: passage[1:]), is_removed
