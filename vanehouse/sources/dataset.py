"""The input directory for the built-in queries.

It holds exported tables, each as ``<name>.parquet`` (a file or a directory). Tables without an
export are read from the live ``lake``, ``warehouse`` or ``metrics`` subdirectory.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from vanehouse import schemas
from vanehouse.session import (
    repartition_small_scan,
    new_scratch_path,
    get_shuffle_partitions,
)
from vanehouse.sources.files import ControlFiles, build_file_stream_reader
from vanehouse.sources.lake import Lake
from vanehouse.sources.metrics import MetricStore
from vanehouse.sources.table import DataDirectory, MissingTableError, Table
from vanehouse.sources.warehouse import Warehouse

# Maps each logical table name to its file name and schema.
TABLES = {
    "locations": ("locations", schemas.LOCATIONS),
    "candidates": ("city_candidates", schemas.CITY_CANDIDATES),
    "responses": ("api_responses", schemas.RESPONSES),
    "documents": ("raw_weather", schemas.DOCUMENTS),
    "cities": ("dim_cities", schemas.CITIES),
    "staging": ("fact_weather_hourly_staging", schemas.STAGING),
    "facts": ("fact_weather_hourly", schemas.FACTS),
    "watermarks": ("etl_watermark", schemas.WATERMARKS),
    "samples": ("metric_samples", schemas.METRIC_SAMPLES),
    "polls": ("collector_polls", schemas.POLLS),
}

_BATCH_BYTES_PER_TASK = 16 << 20


class Dataset:
    """Read-only access to the tables in ``folder``, always with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files = ControlFiles(spark, self.folder)

    def read(self, table_name: str) -> DataFrame:
        """Read a whole table from its export, falling back to the live store."""
        schema = TABLES[table_name][1]
        if export_path := self._export(table_name):
            return self.spark.read.schema(schema).parquet(export_path)
        if table_name == "documents":
            return (
                Lake(self.spark, f"{self.folder}/lake")
                .documents()
                .select(*schema.names)
            )
        return self._live(table_name).read()

    def read_spread(self, table_name: str) -> DataFrame:
        """Read documents or responses, repartitioning a small table so heavy work uses all cores."""
        df = self.read(table_name)
        return repartition_small_scan(df, key=df.columns[0])

    def latest_samples(self, lookback: timedelta) -> DataFrame:
        """Read at least the samples within ``lookback`` of the latest. A live store prunes by day."""
        if self._export("samples"):
            return self.read("samples")
        return MetricStore(self.spark, f"{self.folder}/metrics").samples_around(
            None, lookback
        )

    def stream(self, table_name: str) -> DataFrame:
        """Stream an exported table in micro-batches sized to fit the cluster."""
        name, schema = TABLES[table_name]
        batch_bytes = _BATCH_BYTES_PER_TASK * get_shuffle_partitions(self.spark)
        reader = build_file_stream_reader(self.spark, schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def working_lake(self) -> Lake:
        """Create a scratch lake in the shared directory that references all the documents."""
        path = new_scratch_path(self.spark, "lake")
        if export_path := self._export("documents"):
            return Lake(self.spark, path, borrowed=[export_path])
        return Lake(self.spark, f"{self.folder}/lake").working_copy(path)

    def working_copy(self, *table_names: str) -> Warehouse:
        """Create a scratch warehouse with copies of only the given tables and any lake summary."""
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
        for table_name in table_names:
            if export_path := self._export(table_name):
                getattr(warehouse, table_name).create(
                    borrowed=[DataDirectory(export_path)]
                )
            else:
                getattr(warehouse, table_name).create_as_copy_of(self._live(table_name))
        if self._files.exists("warehouse/lake_summary"):
            warehouse.lake_summary.create_as_copy_of(self._live("lake_summary"))
        warehouse.create()
        return warehouse

    def _export(self, table_name: str) -> str | None:
        name = f"{TABLES[table_name][0]}.parquet"
        return f"{self.folder}/{name}" if self._files.exists(name) else None

    def _live(self, table_name: str) -> Table:
        warehouse = Warehouse(self.spark, f"{self.folder}/warehouse")
        for store in (warehouse, MetricStore(self.spark, f"{self.folder}/metrics")):
            if hasattr(store, table_name):
                return getattr(store, table_name)
        raise MissingTableError(
            f"there is no {TABLES[table_name][0]}.parquet in {self.folder}"
        )
