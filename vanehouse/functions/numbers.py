"""Clamping, safe division and floating-point formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    greatest,
    left,
    length,
    lit,
    regexp_replace,
    repeat,
    rpad,
    substr,
    substring_index,
    translate,
    try_divide,
    when,
)


def clamp(value: Column, low: float, high: float) -> Column:
    """Cast ``value`` to double and clamp it to ``[low, high]``, preserving nulls."""
    value = value.cast("double")
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide as decimals, round half away from zero to ``scale`` places, and return a double."""
    quotient = try_divide(
        numerator.cast("decimal(22,8)"), denominator.cast("decimal(18,6)")
    )
    return F.round(quotient, scale).cast("double")


def shortest_scientific(value: Column) -> Column:
    """Format ``value`` in the shortest scientific notation that round-trips, e.g. ``1.25e+02``."""
    candidates = [format_string(f"%.{precision}e", value) for precision in (14, 15, 16)]
    lossless = coalesce(
        *(when(text.try_cast("double") == value, text) for text in candidates)
    )
    return regexp_replace(lossless, "0+e", "e")


def scientific_to_decimal(scientific: Column) -> Column:
    """Convert ``shortest_scientific`` output to fixed-point with 1+ decimals: -0.0004, 45.0."""
    mantissa = substring_index(scientific, "e", 1)
    exponent = substring_index(scientific, "e", -1).cast("int")
    digits = concat(repeat(lit("0"), -exponent), translate(mantissa, "-.", ""))
    n_integer_digits = greatest(exponent + 1, lit(1))
    padded = rpad(digits, greatest(length(digits), n_integer_digits + 1), "0")
    return concat(
        when(mantissa.startswith("-"), "-").otherwise(""),
        left(padded, n_integer_digits),
        lit("."),
        substr(padded, n_integer_digits + 1),
    )
