"""Weather analytics. Hourly inputs have one row per city and hour, as from ``get_latest_versions``."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    explode,
    floor,
    get,
    grouping_id,
    lag,
    lit,
    pmod,
    regr_slope,
    row_number,
    sequence,
    when,
)

from vanehouse.functions.numbers import ratio, rounded_ratio
from vanehouse.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_microseconds,
    epoch_seconds,
    floor_time,
    seconds_between,
)
from vanehouse.schemas import CITY_HOUR_KEY, DOUBLE, INT, MEASURE_SUM

# Compass sectors of 45 degrees each, clockwise; the first is centred on north.
SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")

_HOUR = timedelta(hours=1)
_MICROSECOND = timedelta(microseconds=1)
_LOOKBACKS_PER_BLOCK = 7


def city_days(hourly_df: DataFrame) -> DataFrame:
    """Pre-aggregate counts, sums and extremes per city and date, so that rollups stay exact."""
    date = col("observation_time").cast("date").alias("forecast_date")
    return hourly_df.groupBy("city_id", date).agg(
        count("*").alias("n_hours"),
        F.min("temperature_2m").alias("min_temperature"),
        F.max("temperature_2m").alias("max_temperature"),
        F.sum("temperature_2m").alias("temperature_sum"),
        count("temperature_2m").alias("n_temperatures"),
        F.sum("precipitation").cast(MEASURE_SUM).alias("precipitation_sum"),
        count("precipitation").alias("n_precipitations"),
        F.max("wind_speed_10m").alias("max_wind_speed"),
    )


def daily_city_weather(hourly_df: DataFrame, cities: DataFrame) -> DataFrame:
    """Summarize the weather per city and date, including incomplete days."""
    mean_temperature = rounded_ratio(col("temperature_sum"), col("n_temperatures"), 6)
    return (
        city_days(hourly_df)
        .join(cities, "city_id")
        .select(
            "city_name",
            "forecast_date",
            "n_hours",
            "min_temperature",
            "max_temperature",
            mean_temperature.alias("mean_temperature"),
            "precipitation_sum",
            "max_wind_speed",
        )
    )


def rollup_by_region(hourly_df: DataFrame, cities: DataFrame) -> DataFrame:
    """Roll up the weather by region and date, by region, and overall. Means are over hourly rows."""
    grain = get(lit(["day", "region", "total"]), bit_count(grouping_id()))
    rolled_up = (
        city_days(hourly_df)
        .join(cities, "city_id")
        .rollup("region", "forecast_date")
        .agg(
            count_distinct("city_id").alias("n_cities"),
            F.sum("n_hours").alias("n_hours"),
            ratio(F.sum("temperature_sum"), F.sum("n_temperatures")).alias(
                "mean_temperature"
            ),
            ratio(F.sum("precipitation_sum"), F.sum("n_precipitations")).alias(
                "mean_precipitation"
            ),
            F.max("max_wind_speed").alias("max_wind_speed"),
            grain.alias("grain"),
        )
    )
    return rolled_up.select("grain", *rolled_up.columns[:-1])


def rank_daily_extremes(
    hourly_df: DataFrame, cities: DataFrame, top_n: int = 3
) -> DataFrame:
    """Rank the warmest, coldest, wettest and windiest cities per date; ties go to the lowest id.

    Spark limits each partition to ``top_n`` rows per date and category before the shuffle.
    """
    columns = {
        "warmest": "max_temperature",
        "coldest": "min_temperature",
        "wettest": "precipitation_sum",
        "windiest": "max_wind_speed",
    }
    metrics = [
        col(name).cast(MEASURE_SUM).alias(category)
        for category, name in columns.items()
    ]
    unpivoted = city_days(hourly_df).unpivot(
        ["forecast_date", "city_id"], metrics, "category", "figure"
    )
    sort_key = when(col("category") == "coldest", col("figure")).otherwise(
        -col("figure")
    )
    rank_window = Window.partitionBy("forecast_date", "category").orderBy(
        sort_key, "city_id"
    )
    return (
        unpivoted.dropna(subset="figure")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .join(cities, "city_id")
        .select("forecast_date", "category", "place", "city_id", "city_name", "figure")
    )


def compute_rolling_weather(
    hourly_df: DataFrame, period: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute total precipitation and mean temperature over the ``period`` ending at each hour."""
    trailing_window = (
        Window.partitionBy("city_id", "block")
        .orderBy("microsecond")
        .rangeBetween(1 - period // _MICROSECOND, Window.currentRow)
    )
    temperature_aggregates = (
        agg_func("temperature_2m").over(trailing_window) for agg_func in (F.sum, count)
    )
    metrics = {
        "n_hours": count("*").over(trailing_window),
        "precipitation_sum": F.sum("precipitation")
        .over(trailing_window)
        .cast(MEASURE_SUM),
        "mean_temperature": rounded_ratio(*temperature_aggregates, 6),
    }
    blocks = _assign_overlapping_blocks(hourly_df, period)
    return blocks.withColumns(metrics).where("at_home").select(*CITY_HOUR_KEY, *metrics)


def fill_temperature_gaps(
    hourly_df: DataFrame, max_gap: timedelta = timedelta(hours=12)
) -> DataFrame:
    """Return known temperatures, linearly interpolating the full hours in gaps up to ``max_gap``."""
    known = hourly_df.select(*CITY_HOUR_KEY, "temperature_2m").dropna()
    window = Window.partitionBy("city_id", "block").orderBy("observation_time")
    intervals = (
        _assign_overlapping_blocks(known, max_gap)
        .withColumn("start", lag("observation_time").over(window))
        .withColumn("start_temperature", lag("temperature_2m").over(window))
        .where("at_home")
    )

    start = col("start")
    end = col("observation_time")
    first_full_hour = floor_time(start, SECONDS_PER_HOUR) + lit(_HOUR)
    should_interpolate = (end - start <= lit(max_gap)) & (first_full_hour < end)
    full_hours = sequence(first_full_hour, end - lit(_MICROSECOND), lit(_HOUR))
    timestamps = when(should_interpolate, array_append(full_hours, end)).otherwise(
        array(end)
    )

    timestamp = col("moment")
    weighted_sum = col("start_temperature") * seconds_between(timestamp, end)
    weighted_sum += col("temperature_2m") * seconds_between(start, timestamp)
    interpolated = rounded_ratio(weighted_sum, seconds_between(start, end), 6)
    temperature = when(timestamp < end, interpolated).otherwise(
        col("temperature_2m").cast(DOUBLE)
    )
    return intervals.withColumn("moment", explode(timestamps)).select(
        "city_id",
        timestamp.alias("observation_time"),
        temperature.alias("temperature"),
        (timestamp < end).alias("interpolated"),
    )


def wind_rose(hourly_df: DataFrame) -> DataFrame:
    """Compute wind frequency and speed per city and compass sector."""
    direction = col("wind_direction_10m")
    sector = get(
        lit(list(SECTORS)), floor((direction + 22) / 45).cast(INT) % len(SECTORS)
    )
    by_sector = (
        hourly_df.where(col("wind_speed_10m").isNotNull() & direction.between(0, 360))
        .groupBy("city_id", sector.alias("sector"))
        .agg(
            count("*").alias("n_hours"),
            ratio(F.sum("wind_speed_10m"), count("*")).alias("mean_speed"),
            F.max("wind_speed_10m").alias("max_speed"),
        )
    )
    share = col("n_hours") / F.sum("n_hours").over(Window.partitionBy("city_id"))
    return by_sector.select(
        "city_id",
        "sector",
        "n_hours",
        share.alias("hour_share"),
        "mean_speed",
        "max_speed",
    )


def temperature_trends(hourly_df: DataFrame) -> DataFrame:
    """Fit a least-squares line to each city's temperatures, with the slope in degrees per day."""
    points = hourly_df.select(
        "city_id",
        epoch_seconds(col("observation_time")).cast(DOUBLE).alias("second"),
        col("temperature_2m").cast(DOUBLE).alias("temperature"),
    )
    slope = regr_slope("temperature", "second")
    mean = avg("temperature")
    return (
        points.dropna()
        .groupBy("city_id")
        .agg(
            count("*").alias("n_hours"),
            (slope * SECONDS_PER_DAY).alias("slope_per_day"),
            (mean - slope * (avg("second") - F.min("second"))).alias(
                "start_temperature"
            ),
            mean.alias("mean_temperature"),
        )
        .where(col("n_hours") >= 2)
    )


def _assign_overlapping_blocks(hourly_df: DataFrame, lookback: timedelta) -> DataFrame:
    """Assign rows to time blocks that each overlap the previous block by ``lookback``.

    A window partitioned by city and ``block`` can then look back that far without holding the
    city's whole history. Rows near the end of a block are duplicated into the next one, where
    ``at_home`` is false.
    """
    lookback_micros = lookback // _MICROSECOND

    def get_block_start(epoch_micros: Column) -> Column:
        return epoch_micros - pmod(
            epoch_micros, lit(_LOOKBACKS_PER_BLOCK * lookback_micros)
        )

    row_micros = col("microsecond")
    blocks = array_distinct(
        array(
            get_block_start(row_micros), get_block_start(row_micros + lookback_micros)
        )
    )
    return (
        hourly_df.withColumn("microsecond", epoch_microseconds(col("observation_time")))
        .withColumn("block", explode(blocks))
        .withColumn("at_home", col("block") == get_block_start(row_micros))
    )
