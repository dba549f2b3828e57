"""Exploratory queries over the raw lake, including all forecast versions and unknown cities."""

from pyspark.sql import DataFrame, SparkSession

from vanehouse.operators import clipping, distributions, exploration, volumes
from vanehouse.operators.exploration import BOX_METRICS, CITY_METRIC_KEYS
from vanehouse.operators.flatten import flatten_for_analysis
from vanehouse.plans.lake_report import write_lake_report
from vanehouse.session import new_scratch_path
from vanehouse.sources.dataset import Dataset


def explore_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full exploratory report and return its summary statistics."""
    documents = Dataset(spark, folder).read_spread("documents")
    return write_lake_report(documents, new_scratch_path(spark, "report"))["statistics"]


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, column and null counts for the raw documents and flattened hourly rows."""
    documents = Dataset(spark, folder).read("documents")
    return exploration.profile_lake(documents, _read_flattened(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five hourly rows in the lake."""
    return exploration.preview_rows(_read_flattened(spark, folder))


def rank_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all cities by document count."""
    return volumes.rank_cities(
        volumes.count_documents_by_city(Dataset(spark, folder).read("documents"))
    )


def city_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cities and documents in the lake."""
    return volumes.compute_city_totals(
        volumes.count_documents_by_city(Dataset(spark, folder).read("documents"))
    )


def distinct_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the time coverage of each city that has hourly rows."""
    return exploration.summarize_city_coverage(_read_flattened(spark, folder))


def city_series(
    spark: SparkSession,
    folder: str,
    metric: str = "temperature",
    city: str | None = None,
) -> DataFrame:
    """Return each city's time series for one metric, numbered in plot order."""
    return exploration.city_series(_read_flattened(spark, folder), metric, city)


def metric_values(
    spark: SparkSession,
    folder: str,
    metric: str = "precipitation",
    city: str | None = None,
) -> DataFrame:
    """Return all non-null values of one metric."""
    return exploration.metric_values(_read_flattened(spark, folder), [metric], city)


def metric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute min, max, mean, exact median and standard deviation for the four analysis metrics."""
    return exploration.summarize_metrics(_read_flattened(spark, folder))


def metric_median(
    spark: SparkSession, folder: str, metric: str = "precipitation"
) -> DataFrame:
    """Compute the exact median of one metric, reading only that metric's arrays."""
    summary = exploration.summarize_metrics(_read_flattened(spark, folder), [metric])
    return summary.select("metric", "median_value")


def metric_histogram(
    spark: SparkSession, folder: str, metric: str = "precipitation"
) -> DataFrame:
    """Compute a histogram of one metric with 30 equal-width bins."""
    values = metric_values(spark, folder, metric)
    return distributions.histogram(distributions.value_counts(values, []))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics per city for temperature, humidity and wind speed."""
    counts = distributions.value_counts(
        _read_box_plot_values(spark, folder), CITY_METRIC_KEYS
    )
    return distributions.box_stats(counts, CITY_METRIC_KEYS)


def box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the individual values outside their city's box plot whiskers."""
    lineage_columns = ["doc_id", "hour_index"]
    outliers = distributions.find_box_outliers(
        _read_box_plot_values(spark, folder), CITY_METRIC_KEYS, lineage_columns
    )
    return outliers.withColumnRenamed("value", "metric_value").select(
        *lineage_columns, "metric", "city", "forecast_time", "metric_value", "side"
    )


def approx_box_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles per city and metric in a single pass."""
    return distributions.approx_quartiles(
        _read_box_plot_values(spark, folder), CITY_METRIC_KEYS
    )


def clipped_city_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean and standard deviation per city and metric after sigma-clipping outliers."""
    counts = distributions.value_counts(
        _read_box_plot_values(spark, folder), CITY_METRIC_KEYS
    )
    return clipping.compute_sigma_clipped_stats(counts, CITY_METRIC_KEYS)


def _read_flattened(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_for_analysis(Dataset(spark, folder).read_spread("documents"))


def _read_box_plot_values(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.metric_values(_read_flattened(spark, folder), BOX_METRICS)
