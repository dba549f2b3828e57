"""Queries over stored forecasts: version history, weather analytics and ML models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vanehouse.models import climates, temperature
from vanehouse.models.examples import split_examples
from vanehouse.models.rain import RAIN_INPUTS, predict_rain, is_rainy, train_rain_model
from vanehouse.operators import promotion, rain, versions, weather
from vanehouse.plans import marts
from vanehouse.session import new_scratch_path
from vanehouse.sources.dataset import Dataset
from vanehouse.streaming.forecasts import latest_forecast_stream


def facts_with_city(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each hourly fact row with its city's name, region and coordinates."""
    dataset = Dataset(spark, folder)
    return promotion.facts_with_city(dataset.read("facts"), dataset.read("cities"))


def upsert_latest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Build the current forecast table from the facts, then upsert the pending staging rows."""
    warehouse = Dataset(spark, folder).working_copy("cities", "staging", "facts")
    marts.build_current_forecast(warehouse)
    marts.merge_pending_forecasts(warehouse)
    return warehouse.current_forecast.read()


def stream_latest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the staging table and return the latest forecast per city and hour."""
    dataset = Dataset(spark, folder)
    path = new_scratch_path(spark, "current")
    job = latest_forecast_stream(
        dataset.stream("staging"), dataset.read("cities"), path
    )
    job.catch_up()
    return job.table.read().withColumnRenamed("id", "staging_id")


def forecast_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forecast per city and hour as of 24 and 72 hours before the latest ingestion."""
    return versions.forecast_as_of(Dataset(spark, folder).read("facts"))


def forecast_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a forecast was unchanged."""
    return versions.build_change_history(Dataset(spark, folder).read("facts"))


def forecast_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the error of earlier forecasts against the final version, by measure and age."""
    return versions.forecast_drift(Dataset(spark, folder).read("facts"))


def daily_city_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily weather aggregates per city and read them back."""
    return marts.build_daily_weather(
        Dataset(spark, folder).working_copy("cities", "facts")
    )


def region_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up weather by region and day, with subtotals and a grand total."""
    return weather.rollup_by_region(
        _read_latest_versions(spark, folder), Dataset(spark, folder).read("cities")
    )


def daily_extreme_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three warmest, coldest, wettest and windiest cities for each day."""
    return weather.rank_daily_extremes(
        _read_latest_versions(spark, folder), Dataset(spark, folder).read("cities")
    )


def rolling_city_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total precipitation and mean temperature per city over a trailing 24-hour window."""
    return weather.compute_rolling_weather(_read_latest_versions(spark, folder))


def fill_hourly_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's temperatures, linearly interpolating gaps of up to 12 hours."""
    return weather.fill_temperature_gaps(_read_latest_versions(spark, folder))


def wind_rose(spark: SparkSession, folder: str) -> DataFrame:
    """Compute wind frequency and speed per city and compass sector."""
    return weather.wind_rose(_read_latest_versions(spark, folder))


def temperature_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each city's linear forecast temperature trend in degrees per day."""
    return weather.temperature_trends(_read_latest_versions(spark, folder))


def rain_systems(spark: SparkSession, folder: str) -> DataFrame:
    """Group rainy days in neighbouring cities into rain systems (connected components)."""
    return rain.find_rain_systems(
        _read_latest_versions(spark, folder), Dataset(spark, folder).read("cities")
    )


def climate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group cities into four clusters by weather profile."""
    return climates.cluster_cities(
        climates.city_profiles(Dataset(spark, folder).read("facts"))
    )


def temperature_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the temperature correction model, then score the held-out forecasts."""
    train_df, test_df = split_examples(
        Dataset(spark, folder).read("facts"), "temperature_2m"
    )
    model_path = new_scratch_path(spark, "model")
    temperature.train_correction(train_df, model_path)
    return temperature.correct_temperatures(test_df, model_path).select(
        "id",
        col("temperature_2m").alias("forecast_temperature"),
        col("final_value").alias("final_temperature"),
        "predicted_temperature",
    )


def rain_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the rain model, then score the held-out forecasts."""
    facts = Dataset(spark, folder).read("facts")
    train_df, test_df = split_examples(facts, "precipitation", *RAIN_INPUTS)
    model_path = new_scratch_path(spark, "model")
    train_rain_model(train_df, model_path)
    final_rain = is_rainy(col("final_value")).alias("final_rain")
    return predict_rain(test_df, model_path).select("id", final_rain, "probability")


def _read_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    return versions.get_latest_versions(Dataset(spark, folder).read("facts"))
