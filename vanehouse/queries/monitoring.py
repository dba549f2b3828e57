"""Pipeline monitoring queries: volumes, backlog, errors, freshness and latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, count

from vanehouse.functions.times import time_literal
from vanehouse.models import growth
from vanehouse.operators import gauges, panels, polls, timeliness, volumes
from vanehouse.plans.cadence import LOAD_SECONDS, POLL_SECONDS
from vanehouse.plans.drill import simulate_outage
from vanehouse.plans.monitoring import collect_metrics, refresh_dashboard
from vanehouse.schemas import GAUGES
from vanehouse.session import new_scratch_path
from vanehouse.sources.dataset import Dataset
from vanehouse.sources.metrics import MetricStore
from vanehouse.streaming.monitoring import (
    ErrorStatusStream,
    document_volume_stream,
    gauge_stream,
)


def metrics_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Collect metrics once and return the volume gauges and the exporter's info row.

    Raises ``OSError`` if a source is unreadable, as there are no earlier values to fall back on.
    """
    dataset = Dataset(spark, folder)
    store = MetricStore(spark, new_scratch_path(spark, "metrics"))
    warehouse = dataset.working_copy("cities", "staging", "facts")
    snapshot = collect_metrics(dataset.working_lake(), warehouse, store)
    if failed_sources := store.polls.version().marks["errors"]:
        raise OSError(f"could not read the {' and the '.join(failed_sources)}")
    is_collection_metric = col("metric").isin(
        gauges.COLLECTION_ERRORS, gauges.LAST_COLLECTION
    )
    return snapshot.where(~is_collection_metric).select(*GAUGES.names)


def monitor_recurring_load(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the gauges before and during a simulated warehouse outage, and through the next load."""
    dataset = Dataset(spark, folder)
    store = MetricStore(spark, new_scratch_path(spark, "metrics"))
    warehouse = dataset.working_copy("cities", "staging", "facts")
    sample_times = array(
        *map(time_literal, simulate_outage(dataset.working_lake(), warehouse, store))
    )
    snapshot_number = (
        array_position(sample_times, col("sample_time"))
        .cast("int")
        .alias("snapshot_number")
    )
    is_exporter_metric = col("metric").isin(
        gauges.EXPORTER_INFO, gauges.LAST_COLLECTION
    )
    return (
        store.samples.read()
        .where(~is_exporter_metric)
        .select(snapshot_number, *GAUGES.names)
    )


def stream_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all documents, staging rows and facts, and return the resulting volume gauges."""
    dataset = Dataset(spark, folder)
    store = MetricStore(spark, new_scratch_path(spark, "metrics"))
    streams = map(dataset.stream, ("documents", "staging", "facts"))
    gauge_stream(*streams, dataset.read("cities"), store).catch_up()
    return store.samples.read().select(*GAUGES.names)


def stream_document_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count streamed documents and their forecast hours per city and ingestion hour."""
    documents = Dataset(spark, folder).stream("documents")
    job = document_volume_stream(documents, new_scratch_path(spark, "volume"))
    job.catch_up()
    return job.table.read()


def stream_error_status(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each source's error count and status colour from a stream of polls."""
    job = ErrorStatusStream(
        Dataset(spark, folder).stream("polls"), new_scratch_path(spark, "status")
    )
    job.catch_up()
    return job.table.read().select(
        *polls.SOURCE_KEYS,
        "n_polls",
        "errors_total",
        "colour",
        "last_success",
        "latest_ok",
    )


def raw_document_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents in the lake."""
    return Dataset(spark, folder).read("documents").agg(count("*").alias("n_documents"))


def raw_documents_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents per city, including cities missing from the city dimension."""
    return volumes.count_documents_by_city(Dataset(spark, folder).read("documents"))


def fact_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the fact table."""
    return Dataset(spark, folder).read("facts").agg(count("*").alias("fact_rows"))


def fact_rows_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hourly fact rows loaded for each city."""
    dataset = Dataset(spark, folder)
    fact_counts = volumes.facts_by_city_id(dataset.read("facts"))
    return volumes.join_city_names(fact_counts, dataset.read("cities"))


def staging_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and age of the staging backlog, per city and overall."""
    return volumes.summarize_staging_backlog(Dataset(spark, folder).read("staging"))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Cheaply estimate duplication in staging using approximate distinct key counts."""
    return volumes.approx_distinct_keys(Dataset(spark, folder).read("staging"))


def processing_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratio of stored facts to rows expected from the lake, per city and overall."""
    dataset = Dataset(spark, folder)
    return volumes.processing_ratio(
        *map(dataset.read, ("documents", "facts", "cities"))
    )


def volume_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dashboard tables for the last hour and return each exporter's current metrics."""
    samples = Dataset(spark, folder).latest_samples(panels.DEFAULT_RANGE)
    return refresh_dashboard(samples, new_scratch_path(spark, "dashboard"))[
        "current_figures"
    ]


def latest_metric_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid value of each time series within the last hour."""
    return panels.get_latest_samples(_read_recent_samples(spark, folder))


def volume_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last hour's raw document and processed row counts, in 15-second buckets."""
    return panels.volume_over_time(_read_recent_samples(spark, folder))


def city_volume_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last hour's raw document and processed row counts per city, in 15-second buckets."""
    return panels.compute_city_volume_over_time(_read_recent_samples(spark, folder))


def threshold_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return every change in the dashboard's threshold statuses over the full history."""
    return panels.detect_status_changes(Dataset(spark, folder).read("samples"))


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag anomalies in five-minute growth rates relative to each exporter's baseline."""
    return growth.flag_anomalies(
        growth.growth_rates(Dataset(spark, folder).read("samples"))
    )


def collection_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running count of failed collections per exporter and source."""
    return polls.compute_running_error_counts(Dataset(spark, folder).read("polls"))


def last_collection_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time of each exporter's last successful poll of any source."""
    return polls.get_last_collection_times(Dataset(spark, folder).read("polls"))


def collection_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods in which an exporter could not reach a source."""
    return polls.detect_outages(Dataset(spark, folder).read("polls"))


def ingestion_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure data freshness and ingestion gaps per city against the polling interval."""
    return timeliness.ingestion_freshness(
        Dataset(spark, folder).read("documents"), POLL_SECONDS
    )


def service_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forecast API's latency and count of requests with no response, per hour."""
    return timeliness.service_latency(Dataset(spark, folder).read("responses"))


def load_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Measure daily latency from ingestion to the fact table against the load interval."""
    return timeliness.load_latency(Dataset(spark, folder).read("facts"), LOAD_SECONDS)


def _read_recent_samples(spark: SparkSession, folder: str) -> DataFrame:
    return panels.filter_recent_samples(
        Dataset(spark, folder).latest_samples(panels.DEFAULT_RANGE)
    )
