"""Flatten documents with parallel arrays into one row per forecast hour.

All transformations are shuffle-free and support streaming. Measures are accessed by index instead
of being zipped, so column pruning can skip the arrays that a query does not use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, posexplode_outer

from vanehouse.functions.times import parse_forecast_times
from vanehouse.schemas import (
    ANALYSIS_METRICS,
    INT,
    MEASURE_TYPES,
    MEASURES,
    RECORD_VALUE_COLUMNS,
    STAGING_KEY,
)


def hourly_list(variable: str) -> Column:
    """Return the payload's hourly array column for ``variable``."""
    return col(f"payload.hourly.{variable}")


def project_documents(
    documents: DataFrame, variables: Sequence[str] = MEASURES
) -> DataFrame:
    """Select lineage columns under their warehouse names, the time array and ``variables``."""
    return documents.select(
        col("doc_id").alias("source_doc_id"),
        col("city").alias("city_name"),
        col("ingestion_timestamp").alias("ingestion_time"),
        hourly_list("time").alias("observation_time"),
        *(hourly_list(name).alias(name) for name in variables),
    )


def drop_incomplete(
    projected: DataFrame, variables: Sequence[str] = MEASURES
) -> DataFrame:
    """Drop projected documents that are missing the time array or any of ``variables``."""
    return projected.dropna(subset=["observation_time", *variables])


def project_complete_documents(
    documents: DataFrame, variables: Sequence[str] = MEASURES
) -> DataFrame:
    """Apply ``project_documents`` and keep only documents that have all the selected arrays."""
    return drop_incomplete(project_documents(documents, variables), variables)


def parse_times(projected: DataFrame, time_col: str = "observation_time") -> DataFrame:
    """Parse an array of time strings into timestamps; invalid elements become null.

    Parsing before the explode keeps Spark from repeating it for the downstream filter.
    """
    return projected.withColumn(time_col, parse_forecast_times(col(time_col)))


def explode_hourly_arrays(
    projected: DataFrame,
    lists: Sequence[str] = MEASURES,
    time_col: str = "observation_time",
) -> DataFrame:
    """Explode ``time_col`` into rows with ``hour_index`` and each array's element at that index.

    Missing or short arrays yield nulls, and elements beyond the end of the time array are ignored.
    """
    other_cols = [name for name in projected.columns if name != time_col]
    # posexplode_outer keeps Spark from evaluating the array again to check whether it is empty.
    exploded = projected.select(
        *other_cols, posexplode_outer(time_col).alias("hour_index", time_col)
    )
    return exploded.where(col("hour_index").isNotNull()).withColumns(
        {name: get(name, "hour_index") for name in lists}
    )


def drop_null_timestamps(
    hourly_df: DataFrame, time_col: str = "observation_time"
) -> DataFrame:
    """Drop rows with a null timestamp. Rows with null measures are kept."""
    return hourly_df.where(col(time_col).isNotNull())


def flatten_valid_hours(
    projected: DataFrame,
    lists: Sequence[str] = MEASURES,
    time_col: str = "observation_time",
) -> DataFrame:
    """Flatten projected documents to one row per valid timestamp, without rounding values."""
    return drop_null_timestamps(
        explode_hourly_arrays(parse_times(projected, time_col), lists, time_col),
        time_col,
    )


def flatten_complete_documents(
    documents: DataFrame, variables: Sequence[str] = MEASURES
) -> DataFrame:
    """Flatten documents strictly, skipping those that are missing any of ``variables``."""
    return flatten_valid_hours(
        project_complete_documents(documents, variables), variables
    ).select("source_doc_id", "hour_index", *STAGING_KEY, *variables)


def cast_measures(records: DataFrame) -> DataFrame:
    """Cast integer measures to int, truncating fractions; out-of-range values become null."""
    int_cols = [name for name, data_type in MEASURE_TYPES.items() if data_type == INT]
    return records.withColumns({name: col(name).try_cast(INT) for name in int_cols})


def to_warehouse_types(records: DataFrame) -> DataFrame:
    """Cast all measures to their warehouse types. Check constraints first: overflow yields null."""
    return records.withColumns(
        {
            name: col(name).try_cast(data_type)
            for name, data_type in MEASURE_TYPES.items()
        }
    )


def hourly_records(documents: DataFrame) -> DataFrame:
    """Return the typed hourly records of all complete documents, without deduplicating."""
    return cast_measures(flatten_complete_documents(documents)).select(
        *STAGING_KEY, *RECORD_VALUE_COLUMNS
    )


def flatten_for_analysis(documents: DataFrame) -> DataFrame:
    """Flatten documents leniently: one row per valid timestamp, with nulls for missing metrics."""
    metrics = list(ANALYSIS_METRICS)
    projected = documents.select(
        "doc_id",
        "city",
        "doc_timestamp",
        hourly_list("time").alias("forecast_time"),
        *(
            hourly_list(variable).alias(metric)
            for metric, variable in ANALYSIS_METRICS.items()
        ),
    )
    return flatten_valid_hours(projected, metrics, "forecast_time").select(
        "doc_id", "hour_index", "city", "doc_timestamp", "forecast_time", *metrics
    )


def preview_first_hours(documents: DataFrame, n_hours: int = 3) -> DataFrame:
    """Return the first ``n_hours`` raw entries of each document, without validation."""
    metrics = ["temperature", "precipitation", "wind_speed"]
    projected = documents.select(
        "doc_id",
        "city",
        F.slice(hourly_list("time"), 1, n_hours).alias("time_text"),
        *(hourly_list(ANALYSIS_METRICS[metric]).alias(metric) for metric in metrics),
    )
    return explode_hourly_arrays(projected, metrics, "time_text").select(
        "doc_id", "hour_index", "city", "time_text", *metrics
    )
