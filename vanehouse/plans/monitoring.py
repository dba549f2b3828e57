"""Collect data volume metrics and refresh the dashboard tables from the metric history."""

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vanehouse.functions.times import EPOCH, utc_now
from vanehouse.operators import gauges, panels, volumes
from vanehouse.operators.rows import create_literal_df, union_all
from vanehouse.plans.cadence import METRICS_SECONDS, Run, run_periodically
from vanehouse.schemas import DOUBLE, LONG, POLLS, STRING, struct_of
from vanehouse.session import checkpoint_dataframe, run_concurrently
from vanehouse.sources.lake import Lake
from vanehouse.sources.metrics import MetricStore
from vanehouse.sources.reports import publish_reports
from vanehouse.sources.table import DataDirectory, Table
from vanehouse.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def collect_metrics(
    lake: Lake,
    warehouse: Warehouse,
    store: MetricStore,
    sample_time: datetime | None = None,
) -> DataFrame:
    """Collect lake and warehouse metrics, append the snapshot to the history and return it.

    The sources are polled independently. A failed source keeps its previous gauge values and is
    logged as a failed poll. Only directories changed since the last collection are read.
    """
    update_lake_counts = partial(lake.summarise, store.lake_levels)
    return take_snapshot(
        store.lake_levels,
        update_lake_counts,
        warehouse,
        store,
        sample_time or utc_now(),
    )


def run_scheduled_collection(
    lake: Lake,
    warehouse: Warehouse,
    store: MetricStore,
    interval_seconds: float = METRICS_SECONDS,
    runs: int | None = None,
) -> Iterator[Run[DataFrame]]:
    """Call ``collect_metrics`` at a fixed interval, continuing even if a snapshot write fails."""
    return run_periodically(
        partial(collect_metrics, lake, warehouse, store), interval_seconds, runs
    )


def take_snapshot(
    lake_counts: Table,
    update_lake_counts: Callable[[], object],
    warehouse: Warehouse,
    store: MetricStore,
    sample_time: datetime,
) -> DataFrame:
    """Like ``collect_metrics``, with a callback to refresh ``lake_counts`` (documents per city)."""
    collectors = {
        gauges.LAKE: update_lake_counts,
        gauges.WAREHOUSE: partial(
            _update_warehouse_counts, warehouse, store.warehouse_levels
        ),
    }
    poll_tasks = [
        partial(_try_poll_source, source, collector)
        for source, collector in collectors.items()
    ]
    success_by_source = dict(
        zip(collectors, run_concurrently(store.spark, *poll_tasks), strict=True)
    )
    samples = [_log_polls(store, success_by_source, sample_time)]
    gauge_sources = (lake_counts, gauges.lake_gauges), (
        store.warehouse_levels,
        gauges.warehouse_gauges,
    )
    samples += [
        to_gauges(table.read())
        for table, to_gauges in gauge_sources
        if table.version().number
    ]
    return store.append_snapshot(union_all(samples), sample_time)


def refresh_dashboard(
    samples: DataFrame,
    output_dir: str,
    now: datetime | None = None,
    span: timedelta = panels.DEFAULT_RANGE,
) -> dict[str, DataFrame]:
    """Write the dashboard panel tables to ``output_dir`` and return them keyed by name."""
    recent_samples = checkpoint_dataframe(
        panels.filter_recent_samples(samples, now, span)
    )
    city_volumes = panels.compute_city_volume_over_time(recent_samples)
    return publish_reports(
        samples.sparkSession,
        output_dir,
        current_figures=lambda: panels.current_figures(recent_samples),
        volume_over_time=lambda: panels.volume_over_time(recent_samples),
        raw_documents_by_city=lambda: city_volumes.drop("processed_rows").dropna(),
        processed_rows_by_city=lambda: city_volumes.drop("raw_documents").dropna(),
    )


def _update_warehouse_counts(warehouse: Warehouse, levels: Table) -> None:
    """Update fact counts per city from added and removed directories, and count the backlog."""
    base = levels.version()
    facts_version = warehouse.facts.version()
    staging_version = warehouse.staging.version()
    counted_dirs = [
        DataDirectory(**directory) for directory in base.marks.get("fact_folders", ())
    ]
    if counted_dirs and (
        changes := warehouse.facts.changes(counted_dirs, facts_version)
    ):
        added, removed = map(volumes.facts_by_city_id, changes)
        partial_counts = [
            levels.read(base),
            added,
            removed.withColumn("fact_rows", -col("fact_rows")),
        ]
        net_counts = (
            union_all(partial_counts)
            .groupBy("city_id")
            .agg(F.sum("fact_rows").alias("fact_rows"))
        )
        counts_by_city = net_counts.where(col("fact_rows") > 0)
    else:
        counts_by_city = volumes.facts_by_city_id(warehouse.facts.read(facts_version))
    backlog = warehouse.staging.pending(staging_version).agg(
        lit(warehouse.staging.count(staging_version)).cast(LONG).alias("total_rows"),
        F.count("*").alias("unprocessed_rows"),
    )
    updated_counts = union_all(
        [counts_by_city.join(warehouse.cities.read(), "city_id", "left"), backlog]
    )
    levels.replace(
        updated_counts,
        base,
        marks={"fact_folders": [asdict(f) for f in facts_version.folders]},
    )


def _try_poll_source(source: str, count: Callable[[], object]) -> bool:
    try:
        count()
    except Exception as error:
        # Omit the exception message because connectors include their connection options in it.
        _log.error(
            "could not collect the metrics of the %s: %s", source, type(error).__name__
        )
        return False
    return True


def _log_polls(
    store: MetricStore, success_by_source: Mapping[str, bool], now: datetime
) -> DataFrame:
    """Append one poll result per source, and return the exporter's self-monitoring metrics.

    The error counters and last collection time are stored in the poll log's metadata, so they
    survive restarts without requiring a scan of the log.
    """
    base = store.polls.version()
    error_counts = dict(base.marks.get("errors", {}))
    error_counts.update(
        {
            source: error_counts.get(source, 0) + 1
            for source, ok in success_by_source.items()
            if not ok
        }
    )
    last_collection = base.marks.get("last_collection")
    if any(success_by_source.values()):
        last_collection = (now - EPOCH).total_seconds()

    poll_rows = [
        (now, store.exporter, source, ok) for source, ok in success_by_source.items()
    ]
    metadata = {"errors": error_counts, "last_collection": last_collection}
    store.polls.append(
        create_literal_df(store.spark, POLLS, poll_rows), base, marks=metadata
    )

    metric_rows = [(gauges.EXPORTER_INFO, None, 1)]
    metric_rows += [
        (gauges.COLLECTION_ERRORS, source, count)
        for source, count in error_counts.items()
    ]
    if last_collection is not None:
        metric_rows.append((gauges.LAST_COLLECTION, None, last_collection))
    schema = struct_of(metric=STRING, source_name=STRING, sample_value=DOUBLE)
    return create_literal_df(store.spark, schema, metric_rows)
