"""Maintain the latest forecast per city and hour from a stream of staging rows."""

from pyspark.sql import DataFrame

from vanehouse.operators.promotion import resolve_city_ids
from vanehouse.operators.versions import newest_staged
from vanehouse.plans.cadence import LOAD_SECONDS
from vanehouse.schemas import CITY_HOUR_KEY, FACT_KEY, MEASURES
from vanehouse.streaming.journal import IncrementalTableJob


def latest_forecast_stream(
    staging: DataFrame,
    cities: DataFrame,
    path: str,
    interval_seconds: float = LOAD_SECONDS,
) -> IncrementalTableJob:
    """Upsert forecasts for known cities by version, so late data never overwrites a newer row."""
    versions = resolve_city_ids(staging, cities).select(*FACT_KEY, "id", *MEASURES)
    return IncrementalTableJob(
        versions,
        CITY_HOUR_KEY,
        newest_staged,
        path,
        interval_seconds,
        dated_by="observation_time",
    )
