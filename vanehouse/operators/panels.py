"""Dashboard panels computed from historical metric samples.

A *series* is identified by exporter, metric, city and source. Values are absolute, never deltas.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, lit, max_by, when

from vanehouse.functions.status import (
    ERROR_THRESHOLDS,
    RATIO_THRESHOLDS,
    completeness_pct,
)
from vanehouse.functions.times import EPOCH, floor_time, time_literal
from vanehouse.operators import gauges
from vanehouse.operators.series import OrderedSeries, changes

# The displayed range, and the width of one step in the time-series panels.
DEFAULT_RANGE = timedelta(hours=1)
STEP_SECONDS = 15

SERIES_KEYS = ("exporter", "metric", "city", "source_name")


def usable(samples: DataFrame) -> DataFrame:
    """Drop samples whose value is null or NaN."""
    return samples.where(col("sample_value").isNotNull() & ~isnan("sample_value"))


def filter_recent_samples(
    samples: DataFrame, now: datetime | None = None, lookback: timedelta = DEFAULT_RANGE
) -> DataFrame:
    """Return usable samples from ``now - lookback`` through ``now``, inclusive.

    ``now`` defaults to the latest sample time.
    """
    end = time_literal(now or samples.agg(F.max("sample_time")).first()[0] or EPOCH)
    return usable(samples).where(col("sample_time").between(end - lit(lookback), end))


def get_latest_samples(recent: DataFrame) -> DataFrame:
    """Return the latest sample per series from the output of ``filter_recent_samples``."""
    return recent.groupBy(*SERIES_KEYS).agg(
        F.max("sample_time").alias("sample_time"),
        max_by("sample_value", "sample_time").alias("sample_value"),
    )


def volume_over_time(recent: DataFrame, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Return raw document and processed row counts per exporter and time step."""
    totals = recent.where(col("city").isNull())
    metrics = gauges.RAW_DOCUMENTS, gauges.PROCESSED_ROWS
    return _downsample_gauges(totals, ["exporter"], metrics, step_seconds)


def compute_city_volume_over_time(
    recent: DataFrame, step_seconds: int = STEP_SECONDS
) -> DataFrame:
    """Return raw document and processed row counts per exporter, city and time step."""
    by_city = recent.where(col("city").isNotNull())
    metrics = gauges.RAW_DOCUMENTS_BY_CITY, gauges.PROCESSED_ROWS_BY_CITY
    return _downsample_gauges(by_city, ["exporter", "city"], metrics, step_seconds)


def current_figures(recent: DataFrame) -> DataFrame:
    """Return the latest values for each exporter's single-stat panels.

    The ratio comes from the last scrape that has both totals, never from two different scrapes.
    """
    metrics = {
        "raw_documents": _metric_value(gauges.RAW_DOCUMENTS),
        "processed_rows": _metric_value(gauges.PROCESSED_ROWS),
        "staging_unprocessed": _metric_value(gauges.STAGING_UNPROCESSED),
        "lake_errors": _metric_value(gauges.COLLECTION_ERRORS, gauges.LAKE),
        "warehouse_errors": _metric_value(gauges.COLLECTION_ERRORS, gauges.WAREHOUSE),
        "last_collection_ms": _metric_value(gauges.LAST_COLLECTION) * 1000,
    }
    scrapes = (
        recent.where(col("city").isNull())
        .groupBy("exporter", "sample_time")
        .agg(*(F.max(value).alias(name) for name, value in metrics.items()))
        .withColumn(
            "ratio_pct", completeness_pct(col("processed_rows"), col("raw_documents"))
        )
    )
    latest = scrapes.groupBy("exporter").agg(
        *(_last_non_null(col(name)).alias(name) for name in (*metrics, "ratio_pct"))
    )
    return latest.select(
        "exporter",
        "raw_documents",
        "processed_rows",
        "staging_unprocessed",
        "ratio_pct",
        RATIO_THRESHOLDS.colour(col("ratio_pct")).alias("ratio_status"),
        "lake_errors",
        "warehouse_errors",
        "last_collection_ms",
    )


def detect_status_changes(samples: DataFrame) -> DataFrame:
    """Return each status indicator's first reading and every reading that changes its colour."""
    is_error = col("metric") == gauges.COLLECTION_ERRORS
    raw = _metric_value(gauges.RAW_DOCUMENTS)
    processed = _metric_value(gauges.PROCESSED_ROWS)
    inputs = (
        usable(samples)
        .where(
            col("city").isNull() & (is_error | raw.isNotNull() | processed.isNotNull())
        )
        .withColumn("panel", when(is_error, "errors").otherwise("ratio"))
    )
    status_series = OrderedSeries(
        inputs, ["exporter", "panel", "source_name"], ["sample_time"]
    )

    is_error_panel = col("panel") == "errors"
    reading = when(is_error_panel, F.max("sample_value")).otherwise(
        completeness_pct(F.max(processed), F.max(raw))
    )
    colour = when(is_error_panel, ERROR_THRESHOLDS.colour(col("reading"))).otherwise(
        RATIO_THRESHOLDS.colour(col("reading"))
    )
    readings = (
        inputs.groupBy(*status_series.keys, "sample_time")
        .agg(reading.alias("reading"))
        .where(col("reading").isNotNull())
        .withColumn("colour", colour)
    )
    return changes(status_series, readings, ["colour"]).select(
        *readings.columns, col("before.colour").alias("previous_colour")
    )


def _metric_value(metric: str, source: str | None = None) -> Column:
    """Return the sample value if its metric and source match, otherwise null."""
    is_match = (col("metric") == metric) & col("source_name").eqNullSafe(source)
    return when(is_match, col("sample_value"))


def _last_non_null(value: Column) -> Column:
    """Return the latest non-null ``value`` in a group, by sample time."""
    return max_by(value, when(value.isNotNull(), col("sample_time")))


def _downsample_gauges(
    samples: DataFrame, keys: list[str], metrics: tuple[str, str], step_seconds: int
) -> DataFrame:
    raw_metric, processed_metric = metrics
    return (
        samples.where(col("metric").isin(*metrics) & col("source_name").isNull())
        .groupBy(
            *keys, floor_time(col("sample_time"), step_seconds).alias("step_start")
        )
        .agg(
            _last_non_null(_metric_value(raw_metric)).alias("raw_documents"),
            _last_non_null(_metric_value(processed_metric)).alias("processed_rows"),
        )
    )
