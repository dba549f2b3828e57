"""Archive expired history from the lake and the warehouse without data loss.

Each table's expired rows are first appended to the archive, skipping any already there, and only
then deleted. A run that fails at any point can therefore be retried safely.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, isnotnull, lit, when
from pyspark.sql.types import StructType

from vanehouse import schemas
from vanehouse.functions.times import time_literal
from vanehouse.operators.promotion import resolve_city_ids
from vanehouse.operators.rows import collect_distinct_dates, union_all
from vanehouse.operators.stretches import (
    HOUR_BUCKET_KEYS,
    build_hour_bitmasks,
    has_missing_hours,
    with_hour_bucket,
)
from vanehouse.schemas import CITY_HOUR_KEY
from vanehouse.session import run_concurrently, written
from vanehouse.sources.lake import Lake
from vanehouse.sources.table import Table, TableVersion
from vanehouse.sources.warehouse import Warehouse

DEFAULT_RETENTION = timedelta(hours=168)


class Archive:
    """Archive tables for ``documents``, ``staging`` and ``facts``, partitioned by ingestion date."""

    def __init__(self, spark: SparkSession, path: str):
        def make_table(
            name: str, schema: StructType, time_column: str = "ingestion_time"
        ) -> Table:
            return Table(
                spark, f"{path}/{name}", schema, dated_by=time_column, optional=True
            )

        self.documents = make_table(
            "raw_weather", schemas.INGESTED_DOCUMENTS, "ingestion_timestamp"
        )
        self.staging = make_table(
            "fact_weather_hourly_staging", schemas.BATCHED_STAGING
        )
        self.facts = make_table("fact_weather_hourly", schemas.FACTS)


def archive_old_history(
    lake: Lake,
    warehouse: Warehouse,
    archive: Archive,
    retention: timedelta = DEFAULT_RETENTION,
) -> None:
    """Archive rows ingested more than ``retention`` before the latest fetch in any of the tables.

    This covers all expired documents, expired staging rows that are processed, and expired facts
    that a newer version supersedes. A fact is retained while a pending row has its key, because the
    next promotion would otherwise reinsert it. Rows with a null ingestion time never expire.
    """
    lake.summarise(warehouse.lake_summary)
    staging_version = warehouse.staging.version()
    document_times, staging_times, fact_times = _collect_fetch_times(
        warehouse, staging_version
    )
    fetch_times = (
        row.newest
        for row in (*document_times, *staging_times, *fact_times)
        if row.newest
    )
    if latest_fetch := max(fetch_times, default=None):
        cutoff = time_literal(latest_fetch) - lit(retention)
        is_expired = col("ingestion_time") < cutoff
        oldest_processed_times = (
            row.oldest_processed for row in staging_times if row.oldest_processed
        )
        expired_days = [
            oldest.date()
            for oldest in oldest_processed_times
            if latest_fetch - oldest > retention
        ]
        run_concurrently(
            warehouse.spark,
            lambda: lake.move_out(
                col("ingestion_timestamp") < cutoff,
                lambda to_archive, days: _append_missing_rows(
                    archive.documents, to_archive, "doc_id", days
                ),
            ),
            lambda: _archive_staging(
                warehouse.staging,
                staging_version,
                archive.staging,
                is_expired,
                expired_days,
            ),
            lambda: _archive_facts(warehouse, archive.facts, is_expired),
        )


def _collect_fetch_times(
    warehouse: Warehouse, staging_version: TableVersion
) -> list[list[Row]]:
    """Collect the ``newest`` fetch time for documents, each day in ``staging_version``, and facts.

    Each staging day also gets ``oldest_processed``, which shows whether it has rows to archive
    without another scan.
    """
    ingestion_time = col("ingestion_time")
    latest_fetch = F.max(ingestion_time).alias("newest")
    day = ingestion_time.cast("date")
    oldest_processed = F.min(when(col("processed"), ingestion_time)).alias(
        "oldest_processed"
    )
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.lake_summary.read()
        .agg(F.max("newest").alias("newest"))
        .collect(),
        lambda: warehouse.staging.aggregate(
            latest_fetch, oldest_processed, by=[day], version=staging_version
        ),
        lambda: warehouse.facts.aggregate(latest_fetch),
    )


def _archive_staging(
    live_table: Table,
    base_version: TableVersion,
    archive_table: Table,
    is_expired: Column,
    days: list[date],
) -> None:
    should_archive = (is_expired & col("processed")).eqNullSafe(True)
    if days:
        _append_missing_rows(
            archive_table,
            live_table.read(base_version).where(should_archive),
            "id",
            days,
        )
        live_table.replace(
            live_table.read(base_version).where(~should_archive),
            base_version,
            marks={"last_id": live_table.last_id(base_version)},
        )


def _archive_facts(
    warehouse: Warehouse, archive_table: Table, is_expired: Column
) -> None:
    live_table = warehouse.facts
    base_version = warehouse.facts.version()
    is_candidate = (
        is_expired & isnotnull("city_id") & isnotnull("observation_time")
    ).eqNullSafe(True)
    facts = live_table.read(base_version)
    # A shuffle hash join holds only the bitmasks in memory and avoids sorting the facts.
    hours_to_retain = _find_hours_to_retain(warehouse, facts, is_expired).hint(
        "shuffle_hash"
    )
    flagged = written(
        with_hour_bucket(facts.where(is_candidate))
        .join(hours_to_retain, ["city_id", *HOUR_BUCKET_KEYS], "left")
        .select(*facts.columns, has_missing_hours("hour_bit", "hours").alias("leaves"))
    )
    to_archive = flagged.where("leaves")
    if days := collect_distinct_dates(to_archive, live_table.dated_by):
        _append_missing_rows(archive_table, to_archive, "id", days)
        days_to_rewrite = (
            days if all(folder.day for folder in base_version.folders) else None
        )
        retained = flagged.where("NOT leaves").drop("leaves")
        if days_to_rewrite:
            retained = retained.where(
                col(live_table.dated_by).cast("date").isin(days_to_rewrite)
            )
        remaining_facts = (
            live_table.read(base_version, days_to_rewrite)
            .where(~is_candidate)
            .unionByName(retained)
        )
        live_table.replace(
            remaining_facts,
            base_version,
            days=days_to_rewrite,
            marks={"last_id": live_table.last_id(base_version)},
        )


def _find_hours_to_retain(
    warehouse: Warehouse, facts: DataFrame, is_expired: Column
) -> DataFrame:
    """Return a bitmask per expired bucket of the ``hours`` not superseded or pending in staging."""
    latest_versions = facts.groupBy(*CITY_HOUR_KEY).agg(
        F.max("ingestion_time").alias("ingestion_time")
    )
    pending = warehouse.staging.pending().where(is_expired)
    pending_masks = build_hour_bitmasks(pending, "city_name", F.min("id").alias("id"))
    masks = [
        build_hour_bitmasks(latest_versions.where(is_expired), "city_id"),
        resolve_city_ids(pending_masks, warehouse.cities.read()),
    ]
    return (
        union_all(masks)
        .groupBy("city_id", *HOUR_BUCKET_KEYS)
        .agg(bit_or("hours").alias("hours"))
    )


def _append_missing_rows(
    archive_table: Table, df: DataFrame, join_key: str, days: list[date]
) -> None:
    """Append the rows of ``df``, ingested on ``days``, whose ``join_key`` is not archived yet."""
    base_version = archive_table.version()
    archive_table.append(
        df.join(archive_table.read(base_version, days), join_key, "left_anti"),
        base_version,
    )
