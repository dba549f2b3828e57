"""Build staging rows from hourly records and maintain the staging table.

When pending rows conflict, the one staged first takes precedence. The documents of a batch are
staged in parallel, so ties within a batch go to the lowest document id, then the first position.
``precedence`` defines that order, which does not depend on how the documents were partitioned.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    struct,
    when,
)

from vanehouse.functions.times import time_literal
from vanehouse.operators.constraints import STAGING_RULES, accepted, refused_records
from vanehouse.operators.flatten import (
    hourly_list,
    to_warehouse_types,
    flatten_complete_documents,
)
from vanehouse.operators.rows import add_missing_columns, first_per_key, sum_or_zero
from vanehouse.schemas import BATCHED_STAGING, LONG, STAGING_KEY

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class BatchSize:
    """The number of documents in a batch and the total length of their time arrays."""

    n_documents: int
    n_positions: int

    @classmethod
    def of(cls, documents: DataFrame) -> Self:
        """Compute the size of ``documents`` in a single scan of one column."""
        n_positions = sum_or_zero(array_size(hourly_list("time")))
        return cls(*documents.agg(count("*"), n_positions).first())


def build_staging_rows(
    documents: DataFrame, batch_size: BatchSize, last_id: int, now: datetime
) -> DataFrame:
    """Convert valid records to typed, pending staging rows with ids greater than ``last_id``.

    To avoid a shuffle, each partition assigns ids from its own range, large enough for all its rows.
    """
    ids_per_partition = min(batch_size.n_positions, 1 << _ROW_BITS)
    numbered = accepted(
        flatten_complete_documents(documents), STAGING_RULES
    ).withColumn("number", monotonically_increasing_id())
    partition_id = shiftright("number", _ROW_BITS)
    row_index = col("number") % (1 << _ROW_BITS)
    overflow_error = raise_error("the documents changed while they were being staged")
    defaults = {
        "id": when(
            row_index < ids_per_partition,
            last_id + 1 + partition_id * ids_per_partition + row_index,
        ).otherwise(overflow_error),
        "created_at": time_literal(now),
        "processed": lit(False),
        "batch_start": lit(last_id + 1).cast(LONG),
    }
    return add_missing_columns(to_warehouse_types(numbered), defaults).select(
        *BATCHED_STAGING.names
    )


def precedence(staged: DataFrame) -> Column:
    """Return the sort key for conflicting rows (lowest wins). Without batches it is just the id."""
    if "batch_start" not in staged.columns:
        return col("id")
    document_id = when(col("batch_start").isNotNull(), col("source_doc_id"))
    batch_start = coalesce("batch_start", "id")
    return struct(batch_start.alias("batch"), document_id.alias("document"), "id")


def build_quarantine_rows(documents: DataFrame, now: datetime) -> DataFrame:
    """Return the rejected records of ``documents`` with their unrounded values and violations."""
    return refused_records(documents).withColumn("created_at", time_literal(now))


def pending_rows(staging: DataFrame) -> DataFrame:
    """Return the rows awaiting promotion. Rows with a null ``processed`` flag are excluded."""
    return staging.where(~col("processed"))


def deduplicate_staging(staging: DataFrame) -> DataFrame:
    """Keep the first row per key and ``processed`` flag, with the group size as ``n_copies``.

    Promotion only ever uses that first row.
    """
    n_copies = count("*").alias("n_copies")
    deduplicated = first_per_key(
        staging, [*STAGING_KEY, "processed"], precedence(staging), n_copies
    )
    return deduplicated.select(*staging.columns, "n_copies")
