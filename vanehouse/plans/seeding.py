"""Initialize the warehouse and seed the city dimension. All jobs here are safe to rerun."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vanehouse.functions.times import utc_now
from vanehouse.operators.cities import build_new_city_rows, apply_city_defaults
from vanehouse.operators.constraints import CITY_RULES, refused
from vanehouse.operators.rows import create_literal_df
from vanehouse.operators.watermarks import DEFAULT_JOB, INITIAL_WATERMARK
from vanehouse.schemas import CITY_CANDIDATES, REJECTED_CITIES, WATERMARKS
from vanehouse.sources.table import Batch
from vanehouse.sources.warehouse import Warehouse

# (name, latitude, longitude) of the seed cities used when none are provided.
DEFAULT_CITIES = (
    ("Toulouse", 43.6047, 1.4442),
    ("Montpellier", 43.6108, 3.8767),
    ("Perpignan", 42.6886, 2.8948),
    ("Carcassonne", 43.2132, 2.3508),
    ("Nîmes", 43.8367, 4.3601),
    ("Albi", 43.9298, 2.148),
)


def build_default_cities(spark: SparkSession) -> DataFrame:
    """Return ``DEFAULT_CITIES`` as candidate rows for ``merge_cities``."""
    rows = [(entry_id, *city) for entry_id, city in enumerate(DEFAULT_CITIES, start=1)]
    return create_literal_df(spark, CITY_CANDIDATES[:-1], rows)


def init_warehouse(warehouse: Warehouse, seed_cities: DataFrame | None = None) -> None:
    """Create missing tables, seed the city dimension and initialize the default job's watermark."""
    warehouse.create()
    merge_cities(
        warehouse,
        build_default_cities(warehouse.spark) if seed_cities is None else seed_cities,
    )
    seed_watermark(warehouse)


def merge_cities(
    warehouse: Warehouse,
    candidates: DataFrame,
    preference: Sequence[str] = ("entry_id",),
) -> Batch:
    """Insert and return the candidates with a new city name. Existing cities are never updated.

    Invalid candidates are written to ``rejected_cities`` with their violations, without duplicates.
    """
    candidates = apply_city_defaults(candidates)
    rejected = refused(candidates, CITY_RULES).select(*REJECTED_CITIES.names)
    warehouse.rejected_cities.append(
        rejected.subtract(warehouse.rejected_cities.read())
    )

    cities = warehouse.cities
    base = cities.version()
    new_cities = build_new_city_rows(
        candidates, cities.read(base), preference, cities.last_id(base)
    )
    return cities.append(new_cities, base)


def register_locations(warehouse: Warehouse, locations: DataFrame) -> Batch:
    """Insert configured locations missing from the city dimension, using the default region."""
    candidates = locations.withColumnRenamed("city", "city_name")
    return merge_cities(warehouse, candidates, preference=("latitude", "longitude"))


def seed_watermark(warehouse: Warehouse, job: str = DEFAULT_JOB) -> None:
    """Set the initial watermark for ``job`` unless it already has a row."""
    if warehouse.watermarks.read().where(col("job_name") == job).isEmpty():
        set_watermark(warehouse, job, INITIAL_WATERMARK)


def set_watermark(warehouse: Warehouse, job: str, watermark: datetime) -> None:
    """Upsert the watermark for ``job``, leaving other jobs unchanged."""
    table = warehouse.watermarks
    base = table.version()
    watermarks = table.read(base)
    matches_job = col("job_name").eqNullSafe(job)
    existing_row = watermarks.where(matches_job).first()
    new_row = (
        existing_row.id if existing_row else table.last_id(base) + 1,
        job,
        watermark,
        utc_now(),
    )
    updated = create_literal_df(warehouse.spark, WATERMARKS, [new_row])
    table.replace(watermarks.where(~matches_job).union(updated), base)
