"""Arithmetic on timezone-naive (``timestamp_ntz``) timestamps.

``date_trunc``, ``timestamp_diff`` and ``unix_millis`` convert through the session time zone, which
shifts times such as 02:30 during a DST transition. These expressions avoid that conversion.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    floor,
    lit,
    timestamp_add,
    transform,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_FORECAST_TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d)?+"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal; ``lit`` would use the system time zone."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return lit(moment.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), time_literal(EPOCH))


def parse_forecast_times(time_strings: Column) -> Column:
    """Parse an array of ``yyyy-MM-ddTHH:mm[:ss]``. Other formats and invalid dates become null.

    A plain cast would accept other formats. Nearly all arrays are fully well formed, so the fast
    path runs one regex over the whole array, at half the cost of matching each element.
    """
    all_well_formed = concat_ws(",", time_strings).rlike(
        rf"^{_FORECAST_TIME_PATTERN}(?:,{_FORECAST_TIME_PATTERN})*+\z"
    )
    validated = transform(
        time_strings,
        lambda text: when(text.rlike(rf"^{_FORECAST_TIME_PATTERN}\z"), text),
    )
    return (
        when(all_well_formed, time_strings)
        .otherwise(validated)
        .try_cast("array<timestamp_ntz>")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (end - start).cast("long")


def epoch_seconds(moment: Column) -> Column:
    """Return exact decimal seconds since the Unix epoch, treating ``moment`` as UTC."""
    return seconds_between(time_literal(EPOCH), moment)


def epoch_microseconds(moment: Column) -> Column:
    """Return integer microseconds since the Unix epoch, treating ``moment`` as UTC."""
    return (epoch_seconds(moment) * 1_000_000).cast("long")


def floor_time(moment: Column, step_seconds: int) -> Column:
    """Round ``moment`` down to a multiple of ``step_seconds`` since midnight."""
    if step_seconds <= 0 or SECONDS_PER_DAY % step_seconds:
        raise ValueError(
            f"a day is not a whole number of steps of {step_seconds} seconds"
        )
    midnight = moment.cast("date").cast("timestamp_ntz")
    elapsed = whole_seconds_between(midnight, moment)
    return timestamp_add(
        "SECOND", floor(elapsed / step_seconds) * step_seconds, midnight
    )
