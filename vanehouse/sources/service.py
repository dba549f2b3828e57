"""Forecast service clients that call the live API or replay recorded responses."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, when, xxhash64
from pyspark.sql.types import StructType

from vanehouse.operators.joins import join_lookup
from vanehouse.operators.responses import error_kind
from vanehouse.schemas import RESPONSES
from vanehouse.session import checkpoint_dataframe

REQUEST_TIMEOUT_SECONDS = 30

_COORDINATE_COLUMNS = ["latitude", "longitude"]
_RESPONSE_COLUMNS = ["fetched_at", "elapsed_ms", "status_code", "body"]


class ForecastService(Protocol):
    """Interface for fetching responses to forecast requests."""

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Given distinct ``latitude``, ``longitude``, ``url`` rows, return at most one response each.

        A response has the coordinates, ``response_id``, ``fetched_at``, ``elapsed_ms``,
        ``status_code`` and ``body``.
        """


@dataclass(frozen=True)
class RecordedService:
    """Replays the latest of the recorded ``responses`` for each coordinate pair."""

    responses: DataFrame

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return the latest recorded response that exactly matches each request's coordinates."""
        latest_response = max_by(
            struct("response_id", *_RESPONSE_COLUMNS),
            struct("fetched_at", "response_id"),
        )
        latest_df = self.responses.groupBy(*_COORDINATE_COLUMNS).agg(
            latest_response.alias("answer")
        )
        return latest_df.join(requests_df, _COORDINATE_COLUMNS, "left_semi").select(
            *_COORDINATE_COLUMNS, "answer.*"
        )


@dataclass(frozen=True)
class HttpService:
    """Sends HTTP requests from the executors, at most ``tasks * threads_per_task`` at a time.

    ``open_url`` has the signature of ``urllib.request.urlopen``; replace it to add a proxy or
    credentials.
    """

    timeout_seconds: float = REQUEST_TIMEOUT_SECONDS
    tasks: int = 8
    threads_per_task: int = 8
    open_url: Callable = urlopen

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Send one GET per request. Errors other than ``HTTPError`` produce a null status code."""
        open_url = self.open_url
        timeout = self.timeout_seconds
        n_threads = self.threads_per_task
        columns = [*_COORDINATE_COLUMNS, *_RESPONSE_COLUMNS]

        def fetch_response(request: tuple[float, float, str]) -> tuple:
            latitude, longitude, url = request
            status = None
            body = None
            start_time = time.monotonic()
            try:
                with open_url(url, timeout=timeout) as response:
                    status, body = response.status, response.read().decode(
                        "utf-8", "replace"
                    )
            except HTTPError as http_error:
                status = http_error.code
            except Exception:
                status = None
            elapsed_ms = int((time.monotonic() - start_time) * 1000)
            fetched_at = datetime.now(UTC).replace(tzinfo=None)
            return latitude, longitude, fetched_at, elapsed_ms, status, body

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            with ThreadPoolExecutor(n_threads) as pool:
                for batch in batches:
                    responses = pool.map(fetch_response, batch.itertuples(index=False))
                    yield pd.DataFrame(responses, columns=columns)

        repartitioned_df = requests_df.select(*_COORDINATE_COLUMNS, "url").repartition(
            self.tasks, "url"
        )
        responses_df = repartitioned_df.mapInPandas(
            fetch_partition, StructType([RESPONSES[name] for name in columns])
        )
        return responses_df.withColumn(
            "response_id", xxhash64(*_COORDINATE_COLUMNS, "fetched_at")
        )


def fetch_forecasts(requests_df: DataFrame, service: ForecastService) -> DataFrame:
    """Return each request with its response and ``error_kind``. Failed responses have a null body.

    Locations with the same coordinates share a single request. Responses are checkpointed, so
    later actions or executor loss do not call the service again.
    """
    responses_df = checkpoint_dataframe(
        service.answer(requests_df.select(*_COORDINATE_COLUMNS, "url").distinct())
        .withColumn("error_kind", error_kind())
        .withColumn("body", when(col("error_kind").isNull(), col("body")))
    )
    joined_df = join_lookup(
        requests_df.drop("url"),
        responses_df,
        _COORDINATE_COLUMNS,
        spread_by=["city"],
        how="left",
    )
    is_missing_response = col("response_id").isNull()
    return joined_df.withColumn(
        "error_kind",
        when(is_missing_response, "no_answer").otherwise(col("error_kind")),
    )
