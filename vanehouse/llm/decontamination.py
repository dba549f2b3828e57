"""Benchmark decontamination using a prefix-filtered containment join.

Each benchmark item is split into sliding windows of words, each represented by its shingles and
their offsets. A document span that meets the containment threshold must contain one of the window's
rarest shingles, the *prefix*; for full containment, this is the single rarest shingle. Only
prefixes are joined. Length and position filters then prune the candidates, and containment is
verified over the window-sized span.

Neither side has to be small. Document shingles are prefiltered with a bounded-size Bloom filter,
which has no false negatives, and the join itself is a standard salted join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    zip_with,
)

from vanehouse.llm.arrays import (
    iter_blocks,
    from_flat,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from vanehouse.llm.columns import text_hash, unique_column_name, join_document_results
from vanehouse.llm.words import SPLIT_AT_PUNCTUATION, Words
from vanehouse.operators.joins import salted_join
from vanehouse.session import written

MIN_SIEVE_BITS, MAX_SIEVE_BITS = 1 << 20, 1 << 28
_BITS_PER_SHINGLE = 32
_PROBE_SHIFTS = (0, 12, 24, 36)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a benchmark window and flagging a document as contaminated.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches where a document has at least ``containment_percent`` of its shingles at the same
    relative offsets, so 100 requires a word-for-word match.
    """

    window_words: int = 13
    shingle_words: int = 5
    containment_percent: int = 100
    hit_percent: int = 5

    def __post_init__(self):
        if not 0 < self.shingle_words <= self.window_words:
            raise ValueError("a shingle must fit into a window")


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Report overlap with benchmark items (``item_id``, ``text``) for each row of ``documents``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The
    result has ``doc_id``, ``n_words``, the sorted ``hit_words`` (zero-based word positions inside a
    matching window), their count ``n_hit``, the sorted distinct ``item_ids``, and ``contaminated``.

    Null text has no words, and an item without words has no windows. An item with a null id counts
    towards hits but is omitted from ``item_ids``. Text is never truncated, duplicate rows each get
    a result, and other columns are ignored. An empty benchmark produces no hits, and empty
    ``documents`` produce no rows.
    """
    return _build_contamination_report(documents, benchmark, rule).drop("text_hash")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows of ``documents`` that ``contamination`` flags as contaminated."""
    contaminated_df = _build_contamination_report(documents, benchmark, rule).where(
        "contaminated"
    )
    keys_df = contaminated_df.select("doc_id", "text_hash").distinct()
    is_clean_col = unique_column_name(documents, "is_clean")
    flagged_df = join_document_results(
        documents, keys_df, lambda result: {is_clean_col: result.isNull()}
    )
    return flagged_df.where(is_clean_col).drop(is_clean_col)


@dataclass(frozen=True)
class _Sieve:
    """A Bloom filter of shingles, with their ``sizes`` in words.

    Exceeding its capacity affects performance but not correctness.
    """

    bits: np.ndarray
    sizes: list[int]

    @classmethod
    def of(cls, shingles_df: DataFrame) -> "_Sieve":
        """Build the filter in Spark. It is at most 32 MB, small enough to send to every task."""
        n_shingles, sizes = shingles_df.agg(
            count("*"), collect_set("shingle_words")
        ).first()
        target_bits = 1 << (_BITS_PER_SHINGLE * n_shingles).bit_length()
        n_bits = min(max(target_bits, MIN_SIEVE_BITS), MAX_SIEVE_BITS)
        probes = [
            shiftrightunsigned("shingle", n).bitwiseAND(n_bits - 1)
            for n in _PROBE_SHIFTS
        ]
        bitmasks = (
            shingles_df.select(explode(array(*probes)).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("cell"))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
            .toArrow()
        )
        bits = np.zeros(n_bits // 64, np.int64)
        bits[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
        return cls(bits, sorted(sizes) or [1])

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that the filter might contain."""
        indices = np.arange(len(hashes))
        values = hashes.view(np.int64)
        for shift in _PROBE_SHIFTS:
            bit = values >> shift & (64 * len(self.bits) - 1)
            matches = np.flatnonzero(self.bits[bit >> 6] >> (bit & 63) & 1)
            indices = indices[matches]
            values = values[matches]
        return indices


def _build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    texts_df = documents.select(col("doc_id").cast("long"), text_hash(), "text")
    prefixes_df = written(
        _select_prefix_shingles(
            written(_build_windows(benchmark, rule)), texts_df, rule
        )
    )
    candidate_type = "struct<shingle: long, place: long, context: array<long>>"
    prefilter = partial(_filter_shingles, _Sieve.of(prefixes_df), _reach(rule))
    schema = (
        f"doc_id long, text_hash long, n_words long, sightings array<{candidate_type}>"
    )
    filtered_df = written(texts_df.mapInArrow(prefilter, schema))

    def union_arrays(arrays: str | Column) -> Column:
        return sort_array(array_distinct(flatten(collect_set(arrays))))

    row_key = struct("doc_id", "text_hash").alias("row")
    hit_positions = sequence("start", col("start") + col("window_words") - 1)
    hits_df = (
        _find_occurrences(filtered_df, prefixes_df, rule)
        .groupBy(row_key)
        .agg(
            union_arrays(hit_positions).alias("hit_words"),
            union_arrays("item_ids").alias("item_ids"),
        )
    )
    n_hit = col("n_hit")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= rule.hit_percent * col("n_words"))
    array_cols = [
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    ]
    return (
        filtered_df.select(row_key, "n_words")
        .join(hits_df, "row", "left")
        .select("row.*", "n_words", *array_cols)
        .withColumn("n_hit", F.size("hit_words").cast("long"))
        .withColumn("contaminated", is_contaminated)
    )


def _build_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return the distinct benchmark windows with their ordered ``shingles`` and source item ids."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            words = Words(block["text"], SPLIT_AT_PUNCTUATION)
            hashes, offsets = words.shingles(rule.shingle_words, whole_if_shorter=True)
            n_windows = words.counts - np.clip(words.counts, 1, rule.window_words) + 1
            item_idx = np.repeat(np.arange(len(block)), n_windows)
            lengths = np.minimum(words.counts[item_idx], rule.window_words)
            n_shingles = np.maximum(lengths - rule.shingle_words, 0) + 1
            flat_hashes = hashes.view(np.int64)[
                concat_ranges(concat_ranges(offsets[:-1], n_windows), n_shingles)
            ]
            shingles = from_flat(flat_hashes, lengths_to_offsets(n_shingles))
            columns = [block["item"].take(item_idx), lengths, shingles]
            yield pa.record_batch(columns, ["item", "window_words", "shingles"])

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return (
        benchmark.select(col("item_id").alias("item"), "text")
        .mapInArrow(
            extract_windows, f"item {id_type}, window_words long, shingles array<long>"
        )
        .groupBy("window_words", "shingles")
        .agg(collect_set("item").alias("item_ids"))
        .withColumn("shingle_words", least("window_words", lit(rule.shingle_words)))
    )


def _select_prefix_shingles(
    windows_df: DataFrame, texts_df: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency.

    The prefix length is the number of allowed mismatches plus one.
    """
    shingles_df = windows_df.select(
        "*", posexplode("shingles").alias("offset", "shingle")
    )
    counts_df = (
        texts_df.select("text")
        .mapInArrow(
            partial(_count_shingles, _Sieve.of(shingles_df)), "shingle long, n long"
        )
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    rarest_first = Window.partitionBy("shingles").orderBy(
        asc_nulls_first("n"), "offset"
    )
    min_matches = ceil(F.size("shingles") * rule.containment_percent / 100)
    return (
        salted_join(shingles_df, counts_df, ["shingle"], ["shingles"], "left")
        .withColumns({"rank": row_number().over(rarest_first), "needed": min_matches})
        .where(col("rank") <= F.size("shingles") - col("needed") + 1)
        .drop("n", "rank")
    )


def _find_occurrences(
    filtered_df: DataFrame, prefixes_df: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Find the matching windows in each document, with their ``start`` word positions."""
    candidates_df = filtered_df.select(
        "doc_id", "text_hash", "n_words", inline("sightings")
    )
    max_start = col("n_words") - col("window_words")
    span = F.slice("context", _reach(rule) + 1 - col("offset"), F.size("shingles"))
    matches = F.filter(
        zip_with(span, "shingles", lambda a, b: a == b), lambda is_match: is_match
    )
    return (
        salted_join(candidates_df, prefixes_df, ["shingle"], ["doc_id", "text_hash"])
        .withColumn("start", col("place") - col("offset"))
        .where((max_start >= 0) & col("start").between(0, max_start))
        .where(F.size(matches) >= col("needed"))
    )


def _reach(rule: ContaminationRule) -> int:
    """Return the context radius: the maximum distance between two shingles in a window."""
    return rule.window_words - rule.shingle_words


def _count_shingles(
    sieve: _Sieve, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        words = Words(block["text"], SPLIT_AT_PUNCTUATION)
        hashes = np.concatenate([words.shingles(size)[0] for size in sieve.sizes])
        shingles, counts = np.unique(hashes[sieve.passing(hashes)], return_counts=True)
        yield pa.record_batch({"shingle": shingles.view(np.int64), "n": counts})


def _filter_shingles(
    sieve: _Sieve, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's Bloom filter matches, with ``reach`` context shingles on each side."""
    deltas = np.arange(-reach, reach + 1)
    for block in iter_blocks(batches):
        words = Words(block["text"], SPLIT_AT_PUNCTUATION)
        matches = []
        for size in sieve.sizes:
            hashes, offsets = words.shingles(size)
            match_idx = sieve.passing(hashes)
            doc_idx = np.searchsorted(offsets, match_idx, "right") - 1
            context_idx = (match_idx[:, None] + deltas).clip(
                offsets[doc_idx, None], offsets[doc_idx + 1, None] - 1
            )
            matches.append(
                (
                    doc_idx,
                    match_idx - offsets[doc_idx],
                    hashes.view(np.int64)[context_idx],
                )
            )
        doc_idx, positions, contexts = map(np.concatenate, zip(*matches, strict=True))
        order = np.argsort(doc_idx, kind="stable")
        candidates = struct_array(
            shingle=contexts[order, reach],
            place=positions[order],
            context=from_flat(
                contexts[order].ravel(), np.arange(len(order) + 1) * len(deltas)
            ),
        )
        doc_candidates = from_flat(
            candidates, lengths_to_offsets(np.bincount(doc_idx, minlength=len(block)))
        )
        columns = [block["doc_id"], block["text_hash"], words.counts, doc_candidates]
        yield pa.record_batch(columns, ["doc_id", "text_hash", "n_words", "sightings"])
