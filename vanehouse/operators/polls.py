"""Exporter health metrics derived from the poll log. Duplicate rows are counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, when

from vanehouse.functions.status import ERROR_THRESHOLDS
from vanehouse.functions.times import epoch_seconds
from vanehouse.operators.series import OrderedSeries, running_sum, runs
from vanehouse.schemas import LONG

SOURCE_KEYS = ("exporter", "source_name")


def compute_running_error_counts(polls: DataFrame) -> DataFrame:
    """Return each source's cumulative failure count per poll, starting at its first failure."""
    failure_flag = col("ok").eqNullSafe(False).cast(LONG)
    counts = OrderedSeries(polls, SOURCE_KEYS, ["poll_time"]).annotate(
        polls.distinct(), errors_total=running_sum(failure_flag)
    )
    return counts.where(col("errors_total") > 0).select(
        *SOURCE_KEYS, "poll_time", "errors_total"
    )


def get_last_collection_times(polls: DataFrame) -> DataFrame:
    """Return each exporter's last successful poll time across sources, or null if it has none."""
    last_success = F.max(when(col("ok"), col("poll_time")))
    return (
        polls.groupBy("exporter")
        .agg(last_success.alias("last_collection"))
        .withColumn(
            "epoch_ms", floor(epoch_seconds(col("last_collection")) * 1000).cast(LONG)
        )
    )


def detect_outages(polls: DataFrame) -> DataFrame:
    """Find runs of consecutive failed polls.

    Only a successful poll ends an outage; polling gaps and unknown outcomes do not.
    """
    known = polls.dropna(subset="ok")
    streaks = runs(
        OrderedSeries(known, SOURCE_KEYS, ["poll_time"]), known.distinct(), ["ok"]
    )
    return streaks.where(~col("ok")).select(
        *SOURCE_KEYS,
        col("run_first").alias("first_failure"),
        col("run_last").alias("last_failure"),
        col("run_rows").alias("failed_polls"),
        col("next_first").alias("recovered_at"),
    )


def to_poll_counts(distinct_polls: DataFrame) -> DataFrame:
    """Convert each poll to a partial aggregate for ``merge_poll_counts``."""
    return distinct_polls.select(
        *SOURCE_KEYS,
        lit(1).cast(LONG).alias("n_polls"),
        col("ok").eqNullSafe(False).cast(LONG).alias("errors_total"),
        when(col("ok"), col("poll_time")).alias("last_success"),
        when(~col("ok"), col("poll_time")).alias("last_failure"),
    )


def merge_poll_counts(
    poll_counts: DataFrame, keys: Sequence[str] = SOURCE_KEYS
) -> DataFrame:
    """Merge counts from disjoint sets of polls, and derive the status colour and latest outcome."""
    merged = poll_counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_polls", "errors_total")),
        *(F.max(name).alias(name) for name in ("last_success", "last_failure")),
    )
    latest_time = greatest("last_success", "last_failure")
    latest_ok = when(
        latest_time.isNotNull(), latest_time.eqNullSafe(col("last_success"))
    )
    colour = ERROR_THRESHOLDS.colour(col("errors_total"))
    return merged.withColumns({"colour": colour, "latest_ok": latest_ok})
