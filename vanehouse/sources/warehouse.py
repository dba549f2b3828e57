"""The star schema and its supporting tables."""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from vanehouse import schemas
from vanehouse.operators.rows import add_missing_columns
from vanehouse.operators.staging import pending_rows
from vanehouse.sources.table import Batch, DataDirectory, Table, TableVersion


class StagingTable(Table):
    """The staging table, whose ``processed`` flags are set by metadata-only commits.

    Promotion marks whole directories, whose false flags then read as true. Queries for pending rows
    skip those directories, so loads do not slow down as history grows.
    """

    def pending(self, version: TableVersion | None = None) -> DataFrame:
        """Return the rows pending promotion."""
        return pending_rows(
            self._scan(_filter_pending_dirs(self._existing(version).folders))
        )

    def backlog_name(self, version: TableVersion) -> str | None:
        """Return a batch name for the pending rows of ``version``, stable until they change."""
        pending_dirs = _filter_pending_dirs(version.folders)
        return f"staged through {pending_dirs[-1].path}" if pending_dirs else None

    def mark_processed(self, version: TableVersion) -> None:
        """Mark the pending rows of ``version`` as processed; rows staged later remain pending."""
        if processed_dirs := _filter_pending_dirs(version.folders):
            latest = self.version()
            dirs = [
                replace(d, promoted=True) if d in processed_dirs else d
                for d in latest.folders
            ]
            self.publish(latest, dirs)

    def _scan(
        self, dirs: Iterable[DataDirectory], schema: StructType | None = None
    ) -> DataFrame:
        dirs = list(dirs)
        pending_df = super()._scan(_filter_pending_dirs(dirs), schema)
        if promoted := [d for d in dirs if d.promoted]:
            flag = when(col("processed").isNotNull(), True)
            return (
                super()
                ._scan(promoted, schema)
                .withColumn("processed", flag)
                .union(pending_df)
            )
        return pending_df

    def _write(self, df: DataFrame, name: str | None, notes: Sequence[str]) -> Batch:
        defaults = {"batch_start": lit(None).cast(schemas.LONG)}
        return super()._write(add_missing_columns(df, defaults), name, notes)

    def _merge_small(self, dirs: Sequence[DataDirectory]) -> list[DataDirectory]:
        # Do not compact pending directories: a running promotion is about to mark them.
        compacted = super()._merge_small([d for d in dirs if d.promoted])
        return [
            *(replace(d, promoted=True) for d in compacted),
            *_filter_pending_dirs(dirs),
        ]


def _filter_pending_dirs(dirs: Iterable[DataDirectory]) -> list[DataDirectory]:
    return [d for d in dirs if not d.promoted]


class Warehouse:
    """All warehouse tables under one root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.cities = Table(
            spark, f"{path}/dim_cities", schemas.CITIES, id_column="city_id"
        )
        self.staging = StagingTable(
            spark,
            f"{path}/fact_weather_hourly_staging",
            schemas.BATCHED_STAGING,
            id_column="id",
        )
        self.facts = Table(
            spark,
            f"{path}/fact_weather_hourly",
            schemas.FACTS,
            dated_by="ingestion_time",
            sorted_by=schemas.CITY_HOUR_KEY,
            id_column="id",
        )
        self.watermarks = Table(
            spark, f"{path}/etl_watermark", schemas.WATERMARKS, id_column="id"
        )
        self.current_forecast = Table(
            spark,
            f"{path}/current_forecast",
            schemas.CURRENT_FORECAST,
            dated_by="observation_time",
            sorted_by=schemas.CITY_HOUR_KEY,
        )
        self.quarantine = Table(
            spark, f"{path}/quarantine", schemas.QUARANTINE, optional=True
        )
        self.rejected_cities = Table(
            spark, f"{path}/rejected_cities", schemas.REJECTED_CITIES, optional=True
        )
        self.unknown_cities = Table(
            spark, f"{path}/unknown_cities", schemas.UNKNOWN_CITIES, optional=True
        )
        self.lake_summary = Table(
            spark, f"{path}/lake_summary", schemas.LAKE_SUMMARY, optional=True
        )
        self.loaded_documents = Table(
            spark,
            f"{path}/loaded_documents",
            schemas.LOADED_DOCUMENTS,
            dated_by="ingestion_timestamp",
            optional=True,
        )

    def create(self) -> None:
        """Create the four core tables if they do not exist."""
        for table in (self.cities, self.staging, self.facts, self.watermarks):
            table.create()
