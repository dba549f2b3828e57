"""Exploratory analysis of the lake, based on the output of ``flatten_for_analysis``.

The source is raw documents, so results include unknown cities and every version of a forecast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_arrays,
)

from vanehouse.operators.distributions import summarise, value_counts
from vanehouse.operators.rows import create_literal_df
from vanehouse.operators.series import OrderedSeries, series_row_number
from vanehouse.schemas import ANALYSIS_METRICS, STRING, struct_of
from vanehouse.session import written

# The metrics whose distributions are compared across cities.
BOX_METRICS = ("temperature", "humidity", "wind_speed")

CITY_METRIC_KEYS = ("city", "metric")


def unpivot_metrics(hourly_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot to one row per hour and ``metric``, with a nullable ``value``."""
    id_cols = ["doc_id", "hour_index", "city", "forecast_time"]
    return hourly_df.unpivot(id_cols, list(metrics), "metric", "value")


def metric_values(
    hourly_df: DataFrame, metrics: Sequence[str], city: str | None = None
) -> DataFrame:
    """Return the ``unpivot_metrics`` rows with a non-null value, optionally for a single city."""
    hours = hourly_df if city is None else hourly_df.where(col("city") == city)
    return unpivot_metrics(hours, metrics).where(col("value").isNotNull())


def summarize_metrics(
    hourly_df: DataFrame, metrics: Sequence[str] = tuple(ANALYSIS_METRICS)
) -> DataFrame:
    """Compute exact statistics per metric across all cities, including metrics with no values."""
    summaries = summarise(
        value_counts(metric_values(hourly_df, metrics), ["metric"]), ["metric"]
    )
    requested_metrics = create_literal_df(
        hourly_df.sparkSession, struct_of(metric=STRING), zip(metrics)
    )
    return requested_metrics.join(summaries, "metric", "left").fillna(0, "n_values")


def summarize_city_coverage(hourly_df: DataFrame) -> DataFrame:
    """Return the row count, distinct hour count and time range of each city with hourly rows."""
    return hourly_df.groupBy("city").agg(
        count("*").alias("n_rows"),
        count_distinct("forecast_time").alias("n_hours"),
        F.min("forecast_time").alias("first_hour"),
        F.max("forecast_time").alias("last_hour"),
    )


def city_series(
    hourly_df: DataFrame, metric: str = "temperature", city: str | None = None
) -> DataFrame:
    """Number each city's ``metric`` values in plot order, keeping nulls and all forecast versions."""
    hours = hourly_df if city is None else hourly_df.where(col("city") == city)
    order_cols = ["forecast_time", "undated", "doc_timestamp", "doc_id", "hour_index"]
    # Numbering scans its input several times; materialize it to parse and explode the lake once.
    flagged = hours.withColumn("undated", col("doc_timestamp").isNull())
    hours = written(flagged.select("city", *order_cols, metric))
    numbered = OrderedSeries(hours, ["city"], order_cols).annotate(
        hours, point_number=series_row_number()
    )
    return numbered.select(
        "doc_id",
        "hour_index",
        "city",
        "point_number",
        "forecast_time",
        "doc_timestamp",
        metric,
    )


def preview_rows(hourly_df: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows, ordered by document and hour index for determinism."""
    return hourly_df.orderBy("doc_id", "hour_index").limit(n_rows)


def profile_table(df: DataFrame, frame_name: str) -> DataFrame:
    """Return one row per column of ``df``, with its null count and the DataFrame's shape."""
    null_counts = {name: count_if(col(name).isNull()) for name in df.columns}
    return build_profile_from_aggregates(df, frame_name, count("*"), null_counts)


def build_profile_from_aggregates(
    df: DataFrame, frame_name: str, n_rows: Column, null_counts: Mapping[str, Column]
) -> DataFrame:
    """Build ``profile_table`` output from row count and per-column null count aggregates."""
    by_column = map_from_arrays(lit(list(null_counts)), array(*null_counts.values()))
    counts = df.agg(n_rows.alias("n_rows"), by_column.alias("nulls"))
    return counts.select(
        "n_rows", explode("nulls").alias("column_name", "n_nulls")
    ).select(
        lit(frame_name).alias("frame_name"),
        "column_name",
        "n_rows",
        lit(len(null_counts)).alias("n_columns"),
        "n_nulls",
    )


def profile_lake(documents: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Run ``profile_table`` on the raw documents and on their hourly rows without lineage columns."""
    hours = hourly_df.drop("doc_id", "hour_index")
    return profile_table(documents, "raw").union(profile_table(hours, "flat"))
