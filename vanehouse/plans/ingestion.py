"""Ingest forecast service responses into the data lake."""

import logging
import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
)

from vanehouse.functions.times import time_literal, utc_now
from vanehouse.operators.responses import (
    to_lake_documents,
    error_kind,
    failures,
    profile_payloads,
    summarize_runs,
)
from vanehouse.plans.cadence import POLL_SECONDS, RETRY_SECONDS, Run, run_periodically
from vanehouse.schemas import RESPONSES
from vanehouse.session import checkpoint_dataframe, run_concurrently, written
from vanehouse.sources.lake import Lake
from vanehouse.sources.service import ForecastService, fetch_forecasts

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PollResult:
    """Counts per attempt for one poll. ``failed`` means no location succeeded in the last one."""

    tallies: DataFrame
    failed: bool


def ingest_responses(responses: DataFrame, lake: Lake) -> DataFrame:
    """Store successful responses as documents, and log failures with their reason.

    Returns counts per run and attempt. An attempt with no successes is reported as failed but
    does not stop the job. Responses are read and classified once for all three outputs.
    """
    return _write_responses(
        written(responses.withColumn("error_kind", error_kind())), lake
    )


def poll_once(
    requests: DataFrame,
    service: ForecastService,
    lake: Lake,
    run_time: datetime,
    retry_seconds: float = RETRY_SECONDS,
) -> PollResult:
    """Fetch all ``requests`` into the lake, retrying once if none succeed."""
    responses, any_succeeded = _run_fetch_attempt(
        requests, service, run_time, try_number=1
    )
    if not any_succeeded:
        time.sleep(retry_seconds)
        retry_responses, any_succeeded = _run_fetch_attempt(
            requests, service, run_time, try_number=2
        )
        responses = responses.union(retry_responses)
    return PollResult(_write_responses(responses, lake), failed=not any_succeeded)


def poll_service(
    requests: DataFrame,
    service: ForecastService,
    lake: Lake,
    interval_seconds: float = POLL_SECONDS,
    runs: int | None = None,
    retry_seconds: float = RETRY_SECONDS,
) -> Iterator[Run[PollResult]]:
    """Poll the service at a fixed interval, continuing after any failed run."""

    def poll(run_time: datetime) -> PollResult:
        result = poll_once(requests, service, lake, run_time, retry_seconds)
        if result.failed:
            _log.error("no location could be fetched in the run of %s", run_time)
        return result

    return run_periodically(poll, interval_seconds, runs)


def check_service(requests: DataFrame, service: ForecastService) -> DataFrame:
    """Fetch ``requests`` once and profile each location's response without writing to the lake."""
    responses, _ = _run_fetch_attempt(requests, service, utc_now(), try_number=1)
    response_metadata = responses.select("response_id", "city", "status_code")
    return response_metadata.join(profile_payloads(responses), "response_id").drop(
        "response_id"
    )


def _write_responses(responses: DataFrame, lake: Lake) -> DataFrame:
    """Write documents, failures and run counts from materialized responses with ``error_kind``."""
    run_summary = summarize_runs(responses)
    run_concurrently(
        lake.spark,
        lambda: lake.append(to_lake_documents(responses.where(isnull("error_kind")))),
        lambda: lake.record_failures(failures(responses.drop("body"))),
        lambda: lake.record_runs(run_summary),
    )
    return run_summary


def _run_fetch_attempt(
    requests: DataFrame, service: ForecastService, run_time: datetime, try_number: int
) -> tuple[DataFrame, bool]:
    """Fetch one response per request, and return the responses and whether any succeeded."""
    metadata_columns = {
        "response_id": monotonically_increasing_id(),
        "dag_run_id": lit(f"poll__{run_time.isoformat()}"),
        "execution_date": lit(run_time.date().isoformat()),
        "try_number": lit(try_number),
        "fetched_at": coalesce("fetched_at", time_literal(run_time)),
    }
    responses = checkpoint_dataframe(
        fetch_forecasts(requests, service).withColumns(metadata_columns)
    )
    any_succeeded = not responses.where(col("error_kind").isNull()).isEmpty()
    return responses.select(*RESPONSES.names, "error_kind"), any_succeeded
