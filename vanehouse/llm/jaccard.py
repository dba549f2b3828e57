"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

1. Documents with identical shingle sets form an equivalence class with one representative.
2. A single shuffle builds an inverted index from shingles to documents. A shingle unique to one
   document counts towards its set size and is then dropped. Shingles with identical posting lists
   are merged into one weighted *token*, so a shared passage costs no more than a word. Tokens are
   globally ordered, rarest first.
3. Similar sets must share a token in their prefixes. Each prefix token is assigned a *pivot*: of
   the sets sharing it, the one whose shingles are most frequent on average. Sets that share a pivot
   form a *cluster*.
4. Within a cluster, the ordered sets are indexed in tries and probed, in tiles of bounded size.

To find connected components, each cluster is first probed with only its pivot. Sets that match the
pivot need not be compared with each other, so only the remaining sets in a large cluster need
superlinear work.

Candidates are never capped or sampled. Shingles are compared using at least 58 hash bits, and whole
sets using 128.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from vanehouse.llm.arrays import (
    iter_blocks,
    distinct_per_list,
    groups,
    mix64,
    reduce_lists,
    run_offsets,
    to_flat,
)
from vanehouse.llm.columns import text_hash, unique_column_name, join_document_results
from vanehouse.llm.postings import (
    BLOCK_BYTES,
    TALLY,
    Census,
    Postings,
    map_reduce_postings,
    tally,
)
from vanehouse.llm.trie import TokenSet, trie_join
from vanehouse.llm.words import Words
from vanehouse.operators.components import connected_components
from vanehouse.operators.joins import salted_join
from vanehouse.session import get_shuffle_partitions, written

# Maximum and minimum tokens per tile side. The minimum applies only if the cluster has that many.
TILE_TOKENS, _MIN_TILE_TOKENS = 1 << 17, 1 << 13
# Within those bounds: target slices for a cluster's smaller side, maximum for its larger side.
_LEAST_SLICES, _ENOUGH_SLICES = 4, 4_096
# Fixed cost added to each set's token count, which also bounds the number of sets per tile.
_SET_OVERHEAD = 128
_SET = ("set_high", "set_low")
_RARITY_SHIFT = 55


class JaccardJoin:
    """Link ``documents`` whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, with A-Z lowercased. Text with fewer than ``shingle_words``
    words forms a single shingle. Text without words has no shingles and matches nothing. Each row
    is treated separately, including duplicate rows and rows with a duplicate or null ``doc_id``.
    Text is never truncated, other columns are ignored, and empty input produces empty results.
    """

    def __init__(self, documents: DataFrame, shingle_words: int = 5, percent: int = 80):
        if not 0 < percent <= 100:
            raise ValueError("the similarity is a percentage above 0")
        self.documents = documents
        self.shingle_words = shingle_words
        self.percent = percent

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative_id`` for each row.

        ``representative_id`` is the minimum id in the row's equivalence class.
        """
        return self._per_row(self._classes, "first_id", "representative_id").drop(
            "text_hash"
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of representative ids, with ``n_common`` and ``similarity``."""
        links_df = self._with_class(
            self._with_class(self._all_links, "node"), "neighbour"
        )
        id_cols = ("node.first_id", "neighbour.first_id")
        union_size = (
            col("node.n_shingles") + col("neighbour.n_shingles") - col("n_common")
        )
        return links_df.select(
            least(*id_cols).alias("left_id"),
            greatest(*id_cols).alias("right_id"),
            "n_common",
            (col("n_common") / union_size).alias("similarity"),
        )

    def link_counts(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``n_links`` for each row.

        ``n_links`` is the number of other rows it matches.
        """
        edges_df = self._all_links.select("node", "neighbour")
        symmetric_df = self._with_class(
            edges_df.union(edges_df.select("neighbour", "node")), "neighbour"
        )
        degrees_df = symmetric_df.groupBy(col("node").alias("holder")).agg(
            F.sum("neighbour.n_rows").alias("n")
        )
        n_links = col("n_rows") - 1 + zeroifnull("n")
        counts_df = self._classes.join(degrees_df, "holder", "left").withColumn(
            "n_links", n_links
        )
        return self._per_row(counts_df, "n_links", "n_links", lit(0)).drop("text_hash")

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

        ``component_id`` is the minimum id in the row's connected component.
        """
        return self._components.drop("text_hash")

    def drop_duplicates(self) -> DataFrame:
        """Keep the document with the minimum id in each component, deduplicated by id and text."""
        is_min_id = col("doc_id").eqNullSafe(col("component_id"))
        keys_df = (
            self._components.where(is_min_id).select("doc_id", "text_hash").distinct()
        )
        keep_col = unique_column_name(self.documents, "stays")
        flagged_df = join_document_results(
            self.documents, keys_df, lambda result: {keep_col: result.isNotNull()}
        )
        deduped_df = flagged_df.where(keep_col).drop(keep_col)
        return (
            deduped_df
            if self._ids_are_keys
            else deduped_df.dropDuplicates(["doc_id", "text"])
        )

    @cached_property
    def _ids_are_keys(self) -> bool:
        return self.documents.agg(count_distinct("doc_id") == count("*")).first()[0]

    @cached_property
    def _texts(self) -> DataFrame:
        """Input rows with a document key, ``holder``. Ids compress much better than hashes."""
        doc_id = col("doc_id").cast("long")
        doc_key = doc_id if self._ids_are_keys else xxhash64(doc_id, "text")
        return self.documents.select(
            doc_id, doc_key.alias("holder"), text_hash(), "text"
        )

    @cached_property
    def _profiles(self) -> DataFrame:
        schema = (
            "doc_id long, holder long, text_hash long, n_shingles long, set_high long, "
            f"set_low long, tally {TALLY}"
        )
        return written(
            self._texts.mapInArrow(
                partial(_fingerprint_sets, self.shingle_words), schema
            )
        )

    @cached_property
    def _classes(self) -> DataFrame:
        """One row per distinct non-empty shingle set, with its representative's ``holder`` key."""
        return written(
            self._profiles.where("n_shingles > 0")
            .groupBy(*_SET, "n_shingles")
            .agg(
                F.min("holder").alias("holder"),
                F.min("doc_id").alias("first_id"),
                count("*").alias("n_rows"),
            )
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """The ordered tokens of each representative with enough shared shingles to match."""
        postings_df = map_reduce_postings(
            self._texts.select("holder", "text"),
            Census.of(self._profiles),
            ["holder"],
            partial(_build_shingle_postings, self.shingle_words),
            _assign_token_ids,
            "holder long, token long",
        )
        sizes_df = self._classes.select("holder", col("n_shingles").alias("size"))
        weighted_df = postings_df.groupBy("holder", "token").agg(
            count("*").alias("weight")
        )
        suffix_window = Window.partitionBy("holder").orderBy(desc("token"))
        in_prefix = 100 * col("left") >= self.percent * col("size")
        weighted_log_freq = shiftright("token", _RARITY_SHIFT) * col("weight")
        sets_df = (
            weighted_df.join(sizes_df.hint("shuffle_hash"), "holder")
            .withColumn("left", F.sum("weight").over(suffix_window))
            .groupBy("holder", "size")
            .agg(
                sort_array(collect_list(struct("token", "weight"))).alias("path"),
                collect_list(when(in_prefix, struct("token", "left"))).alias("prefix"),
                (F.sum(weighted_log_freq) / col("size")).alias("typicality"),
                (count("*") + _SET_OVERHEAD).alias("load"),
            )
            .where(F.size("prefix") > 0)
            .withColumns({"tokens": col("path.token"), "weights": col("path.weight")})
        )
        return written(sets_df.drop("path"))

    @cached_property
    def _clusters(self) -> DataFrame:
        """Each ``pivot`` with the other sets that may match a set containing one of its tokens."""
        prefixes_df = self._sets.select(
            "holder", "size", "load", "typicality", inline("prefix")
        )
        pivots_df = prefixes_df.groupBy("token").agg(
            max_by("holder", struct("typicality", "holder")).alias("pivot"),
            F.min("size").alias("least_size"),
        )
        threshold = self.percent * (col("size") + col("least_size"))
        return written(
            salted_join(prefixes_df, pivots_df, ["token"], ["holder"])
            .where(
                ((100 + self.percent) * col("left") >= threshold)
                & expr("holder <> pivot")
            )
            .select("pivot", "holder", "load")
            .distinct()
        )

    @cached_property
    def _pivot_links(self) -> DataFrame:
        """Links from cluster members (``node``) to their pivots."""
        pivots_df = self._sets.select(col("holder").alias("pivot"), "holder", "load")
        roles_df = _assign_join_roles(self._clusters, stored=True, probes=False).union(
            _assign_join_roles(pivots_df, False, True)
        )
        return written(self._join_in_tiles(roles_df, all_links=True))

    @cached_property
    def _all_links(self) -> DataFrame:
        member_links_df = self._join_in_tiles(
            _assign_join_roles(self._clusters, True, True), all_links=True
        )
        endpoints = ("node", "neighbour")
        ordered_cols = {"node": least(*endpoints), "neighbour": greatest(*endpoints)}
        return written(
            self._pivot_links.union(member_links_df)
            .withColumns(ordered_cols)
            .distinct()
        )

    @cached_property
    def _components(self) -> DataFrame:
        pivot_links_df = self._pivot_links.toDF("holder", "pivot", "n_common")
        members_df = self._clusters.join(pivot_links_df, ["pivot", "holder"], "left")
        roles_df = written(
            _assign_join_roles(members_df, stored=col("n_common").isNull(), probes=True)
        )
        links_df = self._pivot_links.union(
            self._join_in_tiles(roles_df, all_links=False)
        )

        labels_df = connected_components(links_df.select("node", "neighbour"))
        linked_df = written(
            labels_df.withColumnRenamed("node", "holder").join(self._classes, "holder")
        )
        min_ids_df = linked_df.groupBy("component").agg(
            F.min("first_id").alias("least_id")
        )
        components_df = salted_join(linked_df, min_ids_df, ["component"], ["holder"])
        classes_df = self._classes.join(
            components_df.select("holder", "least_id"), "holder", "left"
        )
        classes_df = classes_df.withColumn("least_id", least("least_id", "first_id"))
        return self._per_row(classes_df, "least_id", "component_id")

    def _join_in_tiles(self, roles_df: DataFrame, all_links: bool) -> DataFrame:
        """Join each cluster's indexed and probe sets, partitioned into a grid of small tiles.

        If ``all_links`` is false, each tile emits only enough links to preserve connectivity.
        """
        grids_df = (
            roles_df.groupBy("pivot")
            .agg(*_grid_shape())
            .where("height > 0 AND width > 0")
        )
        height, width = col("height"), col("width")
        row, column = (pmod(xxhash64("holder"), n) for n in (height, width))
        row_cells = sequence(row * width, row * width + width - 1)
        column_cells = sequence(column, height * width - 1, width)
        cells = array_union(
            when(col("stored"), row_cells).otherwise(array()),
            when(col("probes"), column_cells).otherwise(array()),
        )
        tiles_df = (
            salted_join(roles_df, grids_df, ["pivot"], ["holder"])
            .withColumn("cell", explode(cells))
            .select(
                (shiftright(xxhash64("pivot"), 1) + col("cell")).alias("tile"),
                "holder",
                (col("stored") & (expr("cell div width") == row)).alias("stored"),
                (col("probes") & (col("cell") % width == column)).alias("probes"),
            )
        )
        join_tiles = partial(_join_tiles, self.percent, all_links)
        # A cluster's tile ids are consecutive, so they are assigned to partitions round-robin.
        n_partitions = get_shuffle_partitions(roles_df.sparkSession)
        return (
            tiles_df.join(
                self._sets.select("holder", "size", "tokens", "weights"), "holder"
            )
            .repartitionById(n_partitions, pmod("tile", lit(n_partitions)).cast("int"))
            .sortWithinPartitions("tile", "holder")
            .mapInArrow(join_tiles, "node long, neighbour long, n_common long")
        )

    def _with_class(self, links_df: DataFrame, end: str) -> DataFrame:
        """Replace the endpoint column ``end`` with a struct of its equivalence class."""
        classes_df = self._classes.select(
            col("holder").alias(end), struct("*").alias("found")
        )
        joined_df = salted_join(links_df, classes_df, [end], spread_by=links_df.columns)
        return joined_df.drop(end).withColumnRenamed("found", end)

    def _per_row(
        self,
        classes_df: DataFrame,
        column: str,
        name: str,
        default: Column | str = "doc_id",
    ) -> DataFrame:
        """Join ``column`` from each equivalence class back to all of its input rows."""
        profiles_df = self._profiles.select(
            "doc_id", "text_hash", "holder", "n_shingles", *_SET
        )
        joined_df = salted_join(
            profiles_df, classes_df.select(*_SET, column), _SET, ["holder"], "left"
        )
        value = coalesce(column, default).alias(name)
        return joined_df.select("doc_id", "n_shingles", value, "text_hash")


def _assign_join_roles(
    members_df: DataFrame, stored: Column | bool, probes: Column | bool
) -> DataFrame:
    """Flag whether each cluster member is indexed in the trie and whether it probes the trie."""
    role_cols = lit(stored).alias("stored"), lit(probes).alias("probes")
    return members_df.select("pivot", "holder", "load", *role_cols)


def _grid_shape() -> list[Column]:
    """Return aggregates for the number of slices on a cluster's indexed and probe sides.

    A tile's cost grows with the product of its sides, so both use the same slice size.
    """
    sides = {"height": col("stored"), "width": col("probes")}
    loads = {name: F.sum(when(side, col("load"))) for name, side in sides.items()}
    min_load = least(*loads.values())
    max_load = greatest(*loads.values())
    slice_size = greatest(
        min_load / _LEAST_SLICES, max_load / _ENOUGH_SLICES, lit(_MIN_TILE_TOKENS)
    )
    slice_size = least(slice_size, lit(TILE_TOKENS))
    return [
        least(ceil(loads[n] / slice_size), count_if(sides[n])).alias(n) for n in sides
    ]


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    return distinct_per_list(
        *Words(texts).shingles(shingle_words, whole_if_shorter=True)
    )[:2]


def _fingerprint_sets(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the size and fingerprint of each row's shingle set.

    The first row of each block also stores the block's shingle statistics in ``tally``.
    """
    for block in iter_blocks(batches, BLOCK_BYTES):
        hashes, offsets = _shingle_sets(block["text"], shingle_words)
        stats = tally(hashes)
        yield pa.record_batch(
            {
                **{name: block[name] for name in ("doc_id", "holder", "text_hash")},
                "n_shingles": np.diff(offsets),
                "set_high": reduce_lists(np.add, hashes, offsets).view(np.int64),
                "set_low": reduce_lists(np.add, mix64(hashes), offsets).view(np.int64),
                "tally": pa.concat_arrays(
                    [stats, pa.nulls(len(block) - 1, stats.type)]
                ),
            }
        )


def _build_shingle_postings(
    shingle_words: int, block: pa.RecordBatch
) -> tuple[np.ndarray, Postings]:
    hashes, offsets = _shingle_sets(block["text"], shingle_words)
    return hashes, {"holder": np.repeat(block["holder"].to_numpy(), np.diff(offsets))}


def _assign_token_ids(shingles: Postings) -> pa.RecordBatch:
    """Assign token ids: log document frequency in the high bits, then a hash of the posting list.

    A bucket sees only part of a frequent shingle's posting list, so it gets its own token.
    """
    runs = run_offsets(shingles["key"])
    keys = shingles["key"][runs[:-1]]
    hot_key_freq = shingles["popularity"][runs[:-1]]
    posting_hashes = reduce_lists(np.add, mix64(~mix64(shingles["holder"])), runs)
    token_hash = mix64(np.where(hot_key_freq, keys.view(np.uint64), posting_hashes))
    log_freq = (
        4 * np.log2(np.where(hot_key_freq, hot_key_freq, np.diff(runs)))
    ).astype(np.int64)
    tokens = log_freq << _RARITY_SHIFT | (
        token_hash >> np.uint64(64 - _RARITY_SHIFT)
    ).view(np.int64)
    return pa.record_batch(
        {"holder": shingles["holder"], "token": tokens.repeat(np.diff(runs))}
    )


def _join_tiles(
    percent: int, all_links: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in groups(batches, "tile"):
        (tokens, offsets), (weights, _) = to_flat(batch["tokens"]), to_flat(
            batch["weights"]
        )
        spans = zip(offsets, offsets[1:], batch["size"].to_pylist(), strict=False)
        sets = [
            TokenSet(tokens[start:end], weights[start:end], size)
            for start, end, size in spans
        ]
        role_masks = [
            batch[role].to_numpy(zero_copy_only=False) for role in ("stored", "probes")
        ]
        doc_keys = batch["holder"].to_numpy()
        tile_offsets = run_offsets(batch["tile"].to_numpy())
        links = [np.zeros((3, 0), np.int64)]
        for start, end in pairwise(tile_offsets):
            stored, probes = (np.flatnonzero(mask[start:end]) for mask in role_masks)
            tile = sets[start:end]
            for node, neighbours, overlaps in _find_links(
                tile, stored, probes, percent, all_links
            ):
                endpoints = doc_keys[start + node], doc_keys[start + neighbours]
                links.append(np.broadcast_arrays(*endpoints, overlaps))
        yield pa.record_batch(list(np.hstack(links)), ["node", "neighbour", "n_common"])


def _find_links(
    sets: list[TokenSet],
    stored: np.ndarray,
    probes: np.ndarray,
    percent: int,
    all_links: bool,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Run ``trie_join`` and yield links as indices into ``sets``, excluding self-links.

    If ``all_links`` is false, skip links between sets that are already connected.
    """
    if not len(stored) or not len(probes):
        return
    component_ids = np.arange(len(sets))
    matches = trie_join([sets[i] for i in stored], [sets[i] for i in probes], percent)
    for stored_idx, probe_idx, overlaps in matches:
        node = stored[stored_idx]
        neighbours = probes[probe_idx]
        matched_components, first_idx = np.unique(
            component_ids[neighbours], return_index=True
        )
        new_idx = first_idx[matched_components != component_ids[node]]
        yield node, neighbours[new_idx], overlaps[new_idx]
        if not all_links:
            component_ids[np.isin(component_ids, matched_components)] = component_ids[
                node
            ]
