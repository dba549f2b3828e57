"""Streaming ingestion of API responses into the lake."""

from pyspark.sql import DataFrame

from vanehouse.operators.responses import failures, classify_responses, wrap_envelope
from vanehouse.plans.cadence import POLL_SECONDS
from vanehouse.sources.lake import Lake
from vanehouse.streaming.journal import StreamJob


def ingestion_stream(
    responses: DataFrame, lake: Lake, interval_seconds: float = POLL_SECONDS
) -> StreamJob:
    """Store each successful response as a document and log each failure, exactly once.

    Both queries are stateless and store their checkpoints in the lake directory.
    """
    writers = [
        lambda: lake.stream_writer(wrap_envelope(responses), "documents"),
        lambda: lake.stream_writer(failures(classify_responses(responses)), "failures"),
    ]
    return StreamJob(writers, interval_seconds)
