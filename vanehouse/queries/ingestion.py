"""Ingestion queries for locations, API requests, responses and the raw data lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_size, count, isnull

from vanehouse.operators import requests, responses
from vanehouse.operators.flatten import hourly_list
from vanehouse.operators.rows import global_max, union_all
from vanehouse.plans.ingestion import ingest_responses, poll_service
from vanehouse.schemas import DOCUMENTS, LOCATIONS
from vanehouse.session import new_scratch_path
from vanehouse.sources import locations, service
from vanehouse.sources.dataset import Dataset
from vanehouse.sources.lake import Lake
from vanehouse.streaming.ingestion import ingestion_stream

_ENVELOPE_COLUMNS = DOCUMENTS.names[:-1]


def read_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the locations through configuration files and flag incomplete entries."""
    path = new_scratch_path(spark, "locations")
    locations.write_locations(Dataset(spark, folder).read("locations"), path)
    return requests.summarize_locations(locations.read_locations(spark, path))


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build a forecast request for each complete location without sending it."""
    return requests.build_requests(Dataset(spark, folder).read("locations"))


def fetch_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest recorded response, or the failure reason, for each complete location."""
    recorded_service = service.RecordedService(Dataset(spark, folder).read("responses"))
    fetch_results = service.fetch_forecasts(
        build_requests(spark, folder), recorded_service
    )
    return fetch_results.select(
        *LOCATIONS.names, "response_id", "status_code", "error_kind", "body"
    )


def poll_live_service(
    spark: SparkSession,
    folder: str,
    live_service: service.ForecastService | None = None,
) -> DataFrame:
    """Poll once and return the stored hour count or logged error per location and attempt.

    Replays recorded responses unless a ``live_service``, such as ``HttpService()``, is provided.
    """
    source = live_service or service.RecordedService(
        Dataset(spark, folder).read("responses")
    )
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    next(poll_service(build_requests(spark, folder), source, lake)).unwrap()
    successes = lake.documents().select(
        *LOCATIONS.names,
        global_max(lake.runs(), "try_number").alias("try_number"),
        array_size(hourly_list("time")).alias("n_hours"),
    )
    failures = lake.failures().select(*LOCATIONS.names, "try_number", "error_kind")
    return union_all([successes, failures])


def parse_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each requested variable per response, or report why the response is unusable."""
    return responses.profile_variables(Dataset(spark, folder).read_spread("responses"))


def payload_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report service reachability, metadata fields, variables and hour count for each response."""
    return responses.profile_payloads(Dataset(spark, folder).read_spread("responses"))


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report observed payload keys and JSON types, with counts and first and last seen times."""
    return responses.detect_schema_drift(
        Dataset(spark, folder).read_spread("responses")
    )


def ingestion_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count successes and errors per run and attempt, and flag those that failed entirely."""
    return responses.summarize_runs(
        responses.classify_responses(Dataset(spark, folder).read("responses"))
    )


def ingest_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all responses into an empty lake and summarize the stored documents."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    ingest_responses(Dataset(spark, folder).read_spread("responses"), lake)
    return _summarize_documents(lake.documents())


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all responses into an empty lake and summarize the stored documents."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    ingestion_stream(Dataset(spark, folder).stream("responses"), lake).catch_up()
    return _summarize_documents(lake.documents())


def wrap_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run ingestion and summarize the documents it would create from the responses."""
    return _summarize_documents(
        responses.wrap_envelope(Dataset(spark, folder).read("responses"))
    )


def append_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Append all documents to an empty Parquet lake and summarize each date partition."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    lake.append(Dataset(spark, folder).read("documents"))
    n_hours = F.sum(array_size(hourly_list("time")))
    by_run_date = lake.documents().groupBy("run_date")
    return by_run_date.agg(count("*").alias("n_documents"), n_hours.alias("n_hours"))


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lake document's envelope columns and a summary of its nested payload."""
    return _summarize_payloads(Dataset(spark, folder).read("documents"))


def lake_json_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``read_raw`` result after a JSON Lines round trip, which must be lossless."""
    lake = Lake(spark, new_scratch_path(spark, "lake"), "json")
    lake.append(Dataset(spark, folder).read("documents"))
    return _summarize_payloads(lake.documents(DOCUMENTS))


def _summarize_documents(documents: DataFrame) -> DataFrame:
    n_hours = array_size(hourly_list("time"))
    return documents.select(
        "response_id", *_ENVELOPE_COLUMNS, "payload.timezone", n_hours.alias("n_hours")
    )


def _summarize_payloads(documents: DataFrame) -> DataFrame:
    temperatures = hourly_list("temperature_2m")
    return documents.select(
        *_ENVELOPE_COLUMNS,
        "payload.elevation",
        array_size(hourly_list("time")).alias("n_hours"),
        array_size(F.filter(temperatures, isnull)).alias("null_temperatures"),
        array_max(temperatures).alias("max_temperature"),
    )
