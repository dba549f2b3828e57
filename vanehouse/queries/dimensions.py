"""Queries for the city dimension and ETL watermarks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vanehouse.operators.cities import apply_city_defaults
from vanehouse.operators.rows import create_literal_df
from vanehouse.operators.watermarks import compute_job_backlogs
from vanehouse.plans import seeding
from vanehouse.plans.loading import check_dimension
from vanehouse.schemas import LONG, struct_of
from vanehouse.session import new_scratch_path
from vanehouse.sources.dataset import Dataset
from vanehouse.sources.warehouse import Warehouse


def init_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a new warehouse twice from the candidate cities and return the city dimension."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    for _ in range(2):
        seeding.init_warehouse(warehouse, Dataset(spark, folder).read("candidates"))
    return warehouse.cities.read()


def seed_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the candidate cities into the city dimension and return it with new rows flagged."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("cities")
    is_new = col("city_id") > warehouse.cities.last_id()
    seeding.merge_cities(warehouse, dataset.read("candidates"))
    return warehouse.cities.read().withColumn("is_new", is_new)


def register_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Insert configured locations missing from the city dimension and return the updated table."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("cities")
    is_new = col("city_id") > warehouse.cities.last_id()
    seeding.register_locations(warehouse, dataset.read("locations"))
    return warehouse.cities.read().withColumn("is_new", is_new)


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Union candidates and locations. Locations get the default region; explicit nulls are kept."""
    dataset = Dataset(spark, folder)
    locations = dataset.read("locations").withColumnRenamed("city", "city_name")
    return apply_city_defaults(dataset.read("candidates")).unionByName(
        apply_city_defaults(locations)
    )


def dimension_ready(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pre-load check that the city dimension is readable and return its row count."""
    n_cities = check_dimension(Dataset(spark, folder).working_copy("cities"))
    return create_literal_df(spark, struct_of(n_cities=LONG), [[n_cities]])


def seed_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the default job's watermark and return each job's backlog of lake documents."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("watermarks")
    is_new = col("id") > warehouse.watermarks.last_id()
    seeding.seed_watermark(warehouse)
    backlogs = compute_job_backlogs(
        warehouse.watermarks.read(), dataset.read("documents")
    )
    return backlogs.select("job_name", is_new.alias("is_new"), *backlogs.columns[2:])
