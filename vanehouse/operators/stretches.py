"""Encode the keys of hourly rows as bitmasks to compare tables without shuffling their rows.

An *hour bucket* (the ``stretch`` column) covers 64 observation times of one fetch, spaced one hour
apart. Every timestamp, even one that is not on the hour, maps to exactly one bit of one bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    expr,
    floor,
    lit,
    pmod,
)

from vanehouse.functions.times import EPOCH, SECONDS_PER_HOUR, time_literal

HOUR_BUCKET_KEYS = ("ingestion_time", "stretch")
_HOURS_PER_BUCKET = 64


def with_hour_bucket(df: DataFrame) -> DataFrame:
    """Add each row's hour bucket (``stretch``) and its bit within that bucket (``hour_bit``)."""
    since_epoch = col("observation_time") - time_literal(EPOCH)
    hour_offset = pmod(
        floor(since_epoch.cast("long") / SECONDS_PER_HOUR), lit(_HOURS_PER_BUCKET)
    ).cast("int")
    hour_bit = call_function("shiftleft", lit(1).cast("long"), hour_offset)
    bucket_start = since_epoch - hour_offset * expr("INTERVAL '1' HOUR")
    return df.withColumns({"stretch": bucket_start, "hour_bit": hour_bit})


def build_hour_bitmasks(
    df: DataFrame, city_column: str, *aggregates: Column
) -> DataFrame:
    """Build an ``hours`` bitmask per city and hour bucket, plus any extra ``aggregates``."""
    bitmask = bit_or("hour_bit").alias("hours")
    return (
        with_hour_bucket(df)
        .groupBy(city_column, *HOUR_BUCKET_KEYS)
        .agg(bitmask, *aggregates)
    )


def has_missing_hours(hours_column: str, mask_column: str) -> Column:
    """Check whether ``hours_column`` has any bit that ``mask_column`` lacks. A null mask is empty."""
    return col(hours_column).bitwiseAND(bitwise_not(coalesce(mask_column, lit(0)))) != 0
