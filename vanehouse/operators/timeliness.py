"""Freshness and latency metrics for ingestion and loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, lit, when

from vanehouse.functions.times import SECONDS_PER_HOUR, floor_time, seconds_between
from vanehouse.operators.distributions import (
    quantile,
    add_cumulative_counts,
    value_counts,
)
from vanehouse.operators.rows import global_max, sum_or_zero
from vanehouse.operators.series import OrderedSeries, previous_row
from vanehouse.schemas import DOUBLE, LONG


def ingestion_freshness(documents: DataFrame, poll_seconds: float) -> DataFrame:
    """Compute the fetch count, age of the last fetch, longest gap and missed polls per city.

    Age is relative to the latest fetch of any city, so the result does not depend on the wall clock.
    """
    fetches = documents.select(
        "city", col("ingestion_timestamp").alias("fetched")
    ).dropna(subset="fetched")
    with_previous = OrderedSeries(fetches, ["city"], ["fetched"]).annotate(
        fetches.distinct(), before=previous_row("fetched")
    )
    gap_seconds = seconds_between(col("before.fetched"), col("fetched"))
    missed_polls = greatest(floor(gap_seconds / poll_seconds).cast(LONG) - 1, lit(0))
    by_city = with_previous.groupBy("city").agg(
        count("*").alias("n_fetches"),
        F.max("fetched").alias("last_fetch"),
        F.max(gap_seconds).cast(DOUBLE).alias("longest_gap_seconds"),
        F.sum(missed_polls).alias("missed_polls"),
    )
    age_seconds = seconds_between(col("last_fetch"), global_max(fetches, "fetched"))
    return by_city.select(
        "city",
        "n_fetches",
        "last_fetch",
        age_seconds.cast(DOUBLE).alias("age_seconds"),
        "longest_gap_seconds",
        "missed_polls",
    )


def service_latency(responses: DataFrame) -> DataFrame:
    """Compute total requests, unanswered requests and response time percentiles per clock hour."""
    has_response = col("status_code").isNotNull()
    durations = responses.select(
        floor_time(col("fetched_at"), SECONDS_PER_HOUR).alias("hour_start"),
        has_response.alias("answered"),
        col("elapsed_ms").isNotNull().alias("timed"),
        when(has_response, col("elapsed_ms")).cast(DOUBLE).alias("value"),
    )
    keys = ["hour_start", "answered", "timed"]
    return (
        add_cumulative_counts(value_counts(durations, keys), keys)
        .groupBy("hour_start")
        .agg(
            F.sum("n_rows").alias("n_requests"),
            sum_or_zero(when(~col("answered"), col("n_rows"))).alias("unanswered"),
            quantile(0.5).alias("median_ms"),
            quantile(0.95).alias("p95_ms"),
            F.max("value").alias("max_ms"),
        )
    )


def load_latency(facts: DataFrame, late_threshold_seconds: float) -> DataFrame:
    """Compute the exact distribution of fetch-to-fact-table latency in seconds per ingestion date."""
    latencies = facts.select(
        col("ingestion_time").cast("date").alias("ingestion_date"),
        col("created_at").isNotNull().alias("timed"),
        seconds_between(col("ingestion_time"), col("created_at"))
        .cast(DOUBLE)
        .alias("value"),
    )
    keys = ["ingestion_date", "timed"]
    n_rows = col("n_rows")
    return (
        add_cumulative_counts(value_counts(latencies, keys), keys)
        .groupBy("ingestion_date")
        .agg(
            F.sum(n_rows).alias("fact_rows"),
            sum_or_zero(when(~col("timed"), n_rows)).alias("untimed_rows"),
            sum_or_zero(when(col("value") > late_threshold_seconds, n_rows)).alias(
                "late_rows"
            ),
            quantile(0.5).alias("median_seconds"),
            quantile(0.95).alias("p95_seconds"),
            F.max("value").alias("max_seconds"),
        )
    )
