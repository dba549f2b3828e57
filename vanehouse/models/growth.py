"""Anomaly detection on the growth rates of the lake and the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when

from vanehouse.functions.times import floor_time, seconds_between
from vanehouse.operators.distributions import quartiles, value_counts
from vanehouse.operators.gauges import PROCESSED_ROWS, RAW_DOCUMENTS
from vanehouse.operators.joins import join_lookup
from vanehouse.operators.panels import usable
from vanehouse.operators.series import OrderedSeries, last_row, next_row, previous_row
from vanehouse.session import checkpoint_dataframe

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bound on a series' noise estimate, as a fraction of its baseline growth rate.
_MIN_NOISE = 0.1
_SERIES_KEY = ("exporter", "metric")


def growth_rates(samples: DataFrame, step_seconds: int = 300) -> DataFrame:
    """Compute ``growth_per_minute`` between time steps for each exporter and total metric.

    A step's level is its last reading. Two kinds of reading are skipped, and their growth is
    attributed to the next step: a zero that recovers by the next step (a restarted exporter
    reports zero until its first collection), and a reading less than half a step after the
    previous one (loads are bursty, so such a short interval only measures noise).
    """
    totals = usable(samples).where(
        col("metric").isin(RAW_DOCUMENTS, PROCESSED_ROWS)
        & col("city").isNull()
        & col("source_name").isNull()
    )
    step_start = floor_time(col("sample_time"), step_seconds).alias("step_start")
    reading = struct(
        col("sample_time").alias("read_at"), col("sample_value").alias("level")
    )
    steps = checkpoint_dataframe(
        totals.groupBy(*_SERIES_KEY, step_start).agg(
            F.max(reading).alias("closing"),
            F.max(when(col("sample_value") != 0, reading)).alias("not_zero"),
        )
    )
    series = OrderedSeries(steps, _SERIES_KEY, ["step_start"])
    levels = _drop_short_intervals(
        series, _drop_transient_resets(series, steps), step_seconds / 2
    )
    lagged = checkpoint_dataframe(
        series.annotate(levels, before=previous_row("read_at", "level"))
    )
    elapsed_seconds = seconds_between(col("before.read_at"), col("read_at"))
    growth = (col("level") - col("before.level")) / elapsed_seconds * 60
    return lagged.dropna(subset="before").select(
        *_SERIES_KEY, "step_start", "level", growth.alias("growth_per_minute")
    )


def _drop_transient_resets(series: OrderedSeries, steps: DataFrame) -> DataFrame:
    """Return each step's last reading, ignoring transient zeros."""
    with_neighbours = series.annotate(
        steps, before=previous_row("closing"), after=next_row("not_zero")
    )
    ignore_zeros = col("after.not_zero").isNotNull() & ~col(
        "before.closing.level"
    ).eqNullSafe(0)
    reading = when(ignore_zeros, col("not_zero")).otherwise(col("closing"))
    readings = checkpoint_dataframe(
        with_neighbours.select(*_SERIES_KEY, "step_start", reading.alias("reading"))
    )
    return readings.dropna(subset="reading").select(
        *_SERIES_KEY, "step_start", "reading.*"
    )


def _drop_short_intervals(
    series: OrderedSeries, levels: DataFrame, min_seconds: float
) -> DataFrame:
    """Drop readings too close to the previous or final one, keeping each series' endpoints."""
    row_lookups = {"before": previous_row, "after": next_row, "last": last_row}
    with_neighbours = series.annotate(
        levels, **{name: lookup("read_at") for name, lookup in row_lookups.items()}
    )

    def is_short_interval(start_col: str, end_col: str) -> Column:
        return seconds_between(col(start_col), col(end_col)) < min_seconds

    is_interior = col("before").isNotNull() & col("after").isNotNull()
    is_too_close = is_short_interval("before.read_at", "read_at") | is_short_interval(
        "read_at", "last.read_at"
    )
    return (
        checkpoint_dataframe(with_neighbours)
        .where(~(is_interior & is_too_close))
        .select(*levels.columns)
    )


def flag_anomalies(rates: DataFrame, sigmas: float = 4.0) -> DataFrame:
    """Label each row of ``growth_rates`` as normal, stall, surge or drop.

    The baseline is the median of a series' *positive* rates, so a stall is detected even if it
    spans most of the history. ``score`` is the robust z-score against that baseline. A series
    that never grew has no baseline and is treated as stalled throughout.
    """
    rates = checkpoint_dataframe(rates)
    growth = col("growth_per_minute")
    positive_rates = rates.where(growth > 0).withColumn("value", growth)
    noise = greatest(
        (col("q3") - col("q1")) / _NORMAL_IQR, _MIN_NOISE * col("median_value")
    )
    baselines = quartiles(
        value_counts(positive_rates, _SERIES_KEY), _SERIES_KEY
    ).select(
        *_SERIES_KEY,
        col("median_value").alias("usual_per_minute"),
        noise.alias("noise")
    )
    score = (growth - col("usual_per_minute")) / col("noise")
    verdict = (
        when(growth < 0, "drop")
        .when((growth == 0) | (score < -sigmas), "stall")
        .when(score > sigmas, "surge")
        .otherwise("normal")
    )
    with_baseline = join_lookup(
        rates, baselines, _SERIES_KEY, spread_by=["step_start"], how="left"
    )
    return with_baseline.withColumns({"score": score, "verdict": verdict}).drop("noise")
