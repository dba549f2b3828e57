"""Forecast versioning: track how the forecast for each city and hour changes across fetches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    make_dt_interval,
    max_by,
    sqrt,
    struct,
    when,
)

from vanehouse.functions.times import SECONDS_PER_DAY, whole_seconds_between
from vanehouse.operators.rows import first_per_key, global_max, union_all
from vanehouse.operators.series import OrderedSeries, last_row, runs
from vanehouse.operators.staging import precedence
from vanehouse.schemas import CITY_HOUR_KEY, CURRENT_FORECAST, DOUBLE, INT, MEASURES

# Wind direction wraps around at north, so a plain difference is not a valid error metric.
DRIFT_MEASURES = tuple(name for name in MEASURES if name != "wind_direction_10m")


def get_latest_versions(
    facts: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the latest version for each city and hour, even if its measures are null."""
    return (
        _drop_null_city_ids(facts)
        .groupBy(*CITY_HOUR_KEY)
        .agg(*_latest_version_aggregates(columns))
    )


def forecast_as_of(facts: DataFrame, hours_back: Sequence[int] = (24, 72)) -> DataFrame:
    """Return a point-in-time forecast for each offset in ``hours_back`` before the latest fetch."""
    as_of = global_max(facts, "ingestion_time") - make_dt_interval(
        hours=col("hours_back")
    )
    return (
        _drop_null_city_ids(facts)
        .withColumn("hours_back", explode(lit(list(hours_back))))
        .withColumn("as_of", as_of)
        .where(col("ingestion_time") <= col("as_of"))
        .groupBy("hours_back", "as_of", *CITY_HOUR_KEY)
        .agg(*_latest_version_aggregates(MEASURES), count("*").alias("n_versions"))
        .select(
            "hours_back",
            "as_of",
            *CITY_HOUR_KEY,
            "ingestion_time",
            "n_versions",
            *MEASURES,
        )
    )


def build_change_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the measures, with each revision's temperature change."""
    versions = _drop_null_city_ids(facts)
    periods = runs(
        OrderedSeries(versions, CITY_HOUR_KEY, ["ingestion_time"]), versions, MEASURES
    )
    return periods.select(
        *CITY_HOUR_KEY,
        col("run_first").alias("valid_from"),
        col("next_first").alias("valid_to"),
        col("run_rows").alias("n_fetches"),
        *MEASURES,
        (col("temperature_2m") - col("before.temperature_2m")).alias(
            "temperature_change"
        ),
    )


def get_superseded_versions(facts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return superseded facts, with the latest version's time and ``measures`` in ``final``."""
    versions = _drop_null_city_ids(facts)
    with_final = OrderedSeries(versions, CITY_HOUR_KEY, ["ingestion_time"]).annotate(
        versions, final=last_row("ingestion_time", *measures)
    )
    return with_final.where(col("ingestion_time") < col("final.ingestion_time"))


def forecast_drift(
    facts: DataFrame, measures: Sequence[str] = DRIFT_MEASURES
) -> DataFrame:
    """Compute the error of earlier versions against the final one, by measure and age in whole days."""

    def build_error_metrics(measure: str) -> Column:
        error = col(measure).cast(DOUBLE) - col("final")[measure].cast(DOUBLE)
        return struct(
            lit(measure).alias("measure_name"),
            count(error).alias("n_pairs"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mean_abs_error"),
            sqrt(avg(error * error)).alias("rms_error"),
        )

    age_seconds = whole_seconds_between(
        col("ingestion_time"), col("final.ingestion_time")
    )
    return (
        get_superseded_versions(facts, measures)
        .groupBy(floor(age_seconds / SECONDS_PER_DAY).cast(INT).alias("age_days"))
        .agg(array(*map(build_error_metrics, measures)).alias("scores"))
        .select("age_days", inline("scores"))
        .where(col("n_pairs") > 0)
        .select(
            "measure_name", "age_days", "n_pairs", "bias", "mean_abs_error", "rms_error"
        )
    )


def newest_staged(staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently ingested staging row per key, breaking ties by ``precedence``."""
    return first_per_key(staged, keys, _latest_first_sort_key(precedence(staged)))


def upsert_current_forecast(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert staging rows that have a ``city_id`` into the current forecast.

    Only a strictly newer version replaces an existing row, so the merge is idempotent.
    ``change_kind`` records how a row last changed: inserted, updated, or kept since it was built.
    """
    key_exists = bool_or(col("rank").isNull()).alias("was_stored")
    columns = [name for name in CURRENT_FORECAST.names if name != "change_kind"]
    # An existing row has a null rank, so it sorts before staging rows with the same ingestion time.
    candidates = union_all(
        [existing, staged.select(precedence(staged).alias("rank"), *columns)]
    )
    latest = first_per_key(
        candidates, CITY_HOUR_KEY, _latest_first_sort_key(col("rank")), key_exists
    )
    new_change_kind = when(col("was_stored"), "updated").otherwise("inserted")
    return latest.select(
        *columns, coalesce("change_kind", new_change_kind).alias("change_kind")
    )


def _drop_null_city_ids(facts: DataFrame) -> DataFrame:
    return facts.where(col("city_id").isNotNull())


def _latest_version_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that select the latest fact of a group.

    Ingestion times are unique per city and hour, so all columns come from one row. Aggregating them
    separately rather than as a struct lets Spark use a hash aggregate instead of a sort aggregate.
    """
    values = [max_by(name, "ingestion_time").alias(name) for name in columns]
    return [F.max("ingestion_time").alias("ingestion_time"), *values]


def _latest_first_sort_key(tiebreaker: Column) -> Column:
    """Return a sort key on lead time, which puts the latest version of a forecast hour first."""
    return struct(col("observation_time") - col("ingestion_time"), tiebreaker)
