"""Classifier training utilities: deterministic folds, bounded sampling and sums over partitions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    crc32,
    lit,
    pmod,
    xxhash64,
)

from vanehouse.llm.columns import null_to_empty
from vanehouse.session import checkpoint_dataframe, written

_SLICE_SIZE = 1 << 15
_SAMPLE_MARGIN = 100


def assign_fold(n_folds: int) -> Column:
    """Assign a fold using the CRC-32 of ``doc_id`` as a decimal string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int, shard_size: int
) -> DataFrame:
    """Sample the ``text`` and ``label`` of up to ``max_examples`` documents.

    The result is partitioned with a target of ``shard_size`` rows per partition.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows where either is null are ignored.
    Multiple labels for a document are averaged, and duplicate ids keep the lexicographically
    smallest text. Examples are selected and ordered by a hash of the id, so input partitioning
    and row order cannot affect the model.
    """
    id_hash = xxhash64("doc_id")
    mean_labels_df = (
        labels.select("doc_id", "label").dropna().groupBy("doc_id").avg("label")
    )
    # Hashes are uniform, so prefiltering to twice the target fraction keeps the final task small.
    fraction = min(
        2 * (max_examples + _SAMPLE_MARGIN) / max(mean_labels_df.count(), 1), 1
    )
    candidates_df = mean_labels_df.toDF("doc_id", "label").where(
        id_hash / 2.0**64 + 0.5 <= fraction
    )
    sample_df = written(candidates_df.orderBy(id_hash).limit(max_examples))
    n_shards = max(1, -(-sample_df.count() // shard_size))
    examples_df = documents.select("doc_id", null_to_empty("text").alias("text"))
    examples_df = examples_df.join(broadcast(sample_df), "doc_id")
    # Checking for duplicate ids first usually avoids a shuffle of the text column.
    if examples_df.agg(count("*") > count_distinct("doc_id")).first()[0]:
        examples_df = examples_df.groupBy("doc_id", "label").agg(
            F.min("text").alias("text")
        )
    sharded_df = examples_df.repartitionById(
        n_shards, pmod(id_hash, lit(n_shards)).cast("int")
    )
    return checkpoint_dataframe(
        sharded_df.sortWithinPartitions(id_hash).select("text", "label")
    )


def sum_over_partitions(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    zero: np.ndarray,
) -> tuple[np.ndarray, int]:
    """Apply ``compute`` to each partition and return the element-wise sum and partition count.

    ``compute`` must return an array shaped like ``zero``. Executors sum the arrays slice by slice,
    so the driver receives a single array regardless of the number of partitions.
    """
    dtype = zero.dtype

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = compute(batches).astype(dtype).ravel()
        starts = range(0, len(entries), _SLICE_SIZE)
        slices = [entries[start : start + _SLICE_SIZE].tobytes() for start in starts]
        yield pa.record_batch({"start": list(starts), "entries": slices})

    def sum_slices(slices: pa.Table) -> pa.Table:
        # Sort so that floating-point rounding does not depend on task completion order.
        total = sum(
            np.frombuffer(buf, dtype) for buf in sorted(slices["entries"].to_pylist())
        )
        start = slices["start"][:1]
        return pa.table({"start": start, "sum": [total.tobytes()], "n": [len(slices)]})

    by_slice = df.mapInArrow(compute_slices, "start long, entries binary").groupBy(
        "start"
    )
    sums = sorted(
        by_slice.applyInArrow(sum_slices, "start long, sum binary, n long").collect()
    )
    if not sums:
        return zero, 0
    return (
        np.frombuffer(b"".join(row.sum for row in sums), dtype).reshape(zero.shape),
        sums[0].n,
    )
