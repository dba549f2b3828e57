"""Queries that flatten lake documents into hourly records, including each intermediate step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from vanehouse.operators import constraints, flatten
from vanehouse.schemas import MEASURES, SOIL_VARIABLES
from vanehouse.sources.dataset import Dataset

_LINEAGE_COLUMNS = ("source_doc_id", "hour_index")


def hourly_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed hourly records for every document that has all seven measures."""
    return flatten.hourly_records(Dataset(spark, folder).read("documents"))


def soil_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly records of the two soil variables, which are ingested but not warehoused."""
    return flatten.flatten_complete_documents(
        Dataset(spark, folder).read("documents"), SOIL_VARIABLES
    )


def flatten_for_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return four measures for every valid hour in the lake, with nulls for missing measures."""
    return flatten.flatten_for_analysis(Dataset(spark, folder).read("documents"))


def get_first_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw values for the first three hours of every document."""
    return flatten.preview_first_hours(Dataset(spark, folder).read("documents"))


def project_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's lineage columns and the size of each array the transform reads."""
    projected = flatten.project_documents(Dataset(spark, folder).read("documents"))
    array_columns = ["observation_time", *MEASURES]
    return projected.withColumns(
        {f"n_{name}": array_size(name) for name in array_columns}
    ).drop(*array_columns)


def zip_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the hourly arrays of every complete document, leaving timestamps unparsed."""
    exploded = flatten.explode_hourly_arrays(_read_complete_documents(spark, folder))
    return exploded.select(
        *_LINEAGE_COLUMNS, col("observation_time").alias("time_text"), *MEASURES
    )


def parse_observation_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the hourly timestamps of every complete document; invalid values become null."""
    exploded = flatten.explode_hourly_arrays(
        flatten.parse_times(_read_complete_documents(spark, folder))
    )
    return exploded.select(*_LINEAGE_COLUMNS, "observation_time")


def drop_invalid_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return only the hourly rows with a valid observation time."""
    return flatten.drop_null_timestamps(parse_observation_times(spark, folder))


def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the measures of every record, truncating those with an integer type."""
    records = flatten.flatten_complete_documents(
        Dataset(spark, folder).read("documents")
    )
    return flatten.cast_measures(records).select(*_LINEAGE_COLUMNS, *MEASURES)


def cast_to_warehouse_decimals(spark: SparkSession, folder: str) -> DataFrame:
    """Cast measures to their warehouse types for records that pass the staging constraints."""
    records = flatten.flatten_complete_documents(
        Dataset(spark, folder).read("documents")
    )
    valid_records = constraints.accepted(records, constraints.STAGING_RULES)
    return flatten.to_warehouse_types(valid_records).select(
        *_LINEAGE_COLUMNS, *MEASURES
    )


def _read_complete_documents(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.project_complete_documents(Dataset(spark, folder).read("documents"))
