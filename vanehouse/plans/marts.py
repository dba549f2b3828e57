"""Data marts derived from the fact table for consumers that need only the latest forecast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from vanehouse.operators.promotion import resolve_city_ids
from vanehouse.operators.rows import collect_distinct_dates
from vanehouse.operators.versions import get_latest_versions, upsert_current_forecast
from vanehouse.operators.weather import daily_city_weather
from vanehouse.schemas import RECORD_VALUE_COLUMNS
from vanehouse.sources.reports import publish_report
from vanehouse.sources.warehouse import Warehouse


def build_current_forecast(warehouse: Warehouse) -> None:
    """Rebuild ``current_forecast`` with the latest stored version for each city and hour."""
    latest_forecasts = get_latest_versions(warehouse.facts.read(), RECORD_VALUE_COLUMNS)
    warehouse.current_forecast.replace(
        latest_forecasts.withColumn("change_kind", lit("kept"))
    )


def merge_pending_forecasts(warehouse: Warehouse) -> None:
    """Upsert pending staging rows into ``current_forecast``, rewriting only the affected dates."""
    table = warehouse.current_forecast
    pending = warehouse.staging.pending()
    base = table.version()
    affected_dates = collect_distinct_dates(pending, "observation_time")
    updates = resolve_city_ids(pending, warehouse.cities.read())
    table.replace(
        upsert_current_forecast(table.read(base, affected_dates), updates),
        base,
        days=affected_dates,
    )


def build_daily_weather(warehouse: Warehouse) -> DataFrame:
    """Write the ``daily_city_weather`` table from the latest forecast for each hour."""
    daily_weather = daily_city_weather(
        get_latest_versions(warehouse.facts.read()), warehouse.cities.read()
    )
    return publish_report(daily_weather, warehouse.path, "daily_city_weather")
