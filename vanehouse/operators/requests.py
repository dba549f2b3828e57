"""Build forecast API requests from configured locations."""

from collections.abc import Sequence
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, isnotnull, lit

from vanehouse.functions.numbers import shortest_scientific, scientific_to_decimal
from vanehouse.schemas import LOCATIONS, REQUESTED_VARIABLES

# A placeholder endpoint, and the time zone requested for forecast timestamps.
DEFAULT_ENDPOINT = "https://forecast.example/v1/forecast"
DEFAULT_TIMEZONE = "Europe/Paris"


def is_complete() -> Column:
    """Check whether a location has a name and both coordinates."""
    return isnotnull("city") & isnotnull("latitude") & isnotnull("longitude")


def summarize_locations(locations: DataFrame) -> DataFrame:
    """Return each distinct location with its entry count and a completeness flag."""
    counts = locations.groupBy(*LOCATIONS.names).agg(count("*").alias("n_entries"))
    return counts.withColumn("complete", is_complete())


def build_requests(
    locations: DataFrame,
    endpoint: str = DEFAULT_ENDPOINT,
    variables: Sequence[str] = REQUESTED_VARIABLES,
    timezone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Return each complete location with its hourly forecast request ``url``."""
    shared_parameters = urlencode({"hourly": ",".join(variables), "timezone": timezone})
    coords = {
        f"_{name}": shortest_scientific(col(name)) for name in ("latitude", "longitude")
    }
    url = concat(
        lit(f"{endpoint}?latitude="),
        scientific_to_decimal(col("_latitude")),
        lit("&longitude="),
        scientific_to_decimal(col("_longitude")),
        lit(f"&{shared_parameters}"),
    )
    complete_locations = locations.where(is_complete()).withColumns(coords)
    return complete_locations.select(*LOCATIONS.names, url.alias("url"))
