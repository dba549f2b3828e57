"""Streaming load of lake documents into the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from vanehouse.functions.times import utc_now
from vanehouse.operators.flatten import hourly_list
from vanehouse.operators.staging import (
    BatchSize,
    build_quarantine_rows,
    build_staging_rows,
)
from vanehouse.plans.cadence import LOAD_SECONDS
from vanehouse.plans.loading import promote_staging
from vanehouse.schemas import MEASURES
from vanehouse.session import run_concurrently
from vanehouse.sources.warehouse import Warehouse
from vanehouse.streaming.journal import Journal, StreamJob


def load_stream(
    documents: DataFrame,
    warehouse: Warehouse,
    name: str = "lake",
    interval_seconds: float = LOAD_SECONDS,
) -> StreamJob:
    """Stage and promote new documents at every interval, using the same rules as the batch job.

    Rows are deduplicated against the fact table. Stateful deduplication would only work within a
    watermark and would drop documents that arrive days late. Checkpoints are stored in the
    warehouse under the stream's ``name``.
    """
    hourly = struct(
        *(hourly_list(variable).alias(variable) for variable in ("time", *MEASURES))
    )
    projected = documents.select(
        "doc_id",
        "city",
        "ingestion_timestamp",
        struct(hourly.alias("hourly")).alias("payload"),
    )
    journal = Journal(projected, f"{warehouse.path}/streams/{name}")

    def write_staging() -> None:
        if pending := journal.unsettled(warehouse.staging):
            last_id = warehouse.staging.last_id(pending.base)
            df = build_staging_rows(
                pending.rows, BatchSize.of(pending.rows), last_id, utc_now()
            )
            warehouse.staging.append(df, pending.base, marks=pending.marks)

    def write_quarantine() -> None:
        if pending := journal.unsettled(warehouse.quarantine):
            df = build_quarantine_rows(pending.rows, utc_now())
            warehouse.quarantine.append(df, pending.base, marks=pending.marks)

    def load_pending() -> None:
        run_concurrently(warehouse.spark, write_staging, write_quarantine)
        if not warehouse.staging.pending().isEmpty():
            promote_staging(warehouse)

    return StreamJob([journal.writer], interval_seconds, load_pending)
