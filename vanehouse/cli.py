"""Command-line interface. Each command is a function whose parameters define its CLI arguments."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vanehouse.operators.requests import build_requests
from vanehouse.operators.watermarks import DEFAULT_JOB
from vanehouse.plans import (
    chain,
    databases,
    ingestion,
    loading,
    marts,
    monitoring,
    seeding,
    upkeep,
)
from vanehouse.plans.archive import Archive, archive_old_history
from vanehouse.plans.cadence import LOAD_SECONDS, METRICS_SECONDS, POLL_SECONDS, Run
from vanehouse.plans.lake_report import write_lake_report
from vanehouse.queries import all_queries
from vanehouse.schemas import POLLS, QUARANTINE, RESPONSES, STAGING
from vanehouse.session import build_session
from vanehouse.sources.database import Database
from vanehouse.sources.files import build_file_stream_reader
from vanehouse.sources.lake import Lake
from vanehouse.sources.locations import read_locations
from vanehouse.sources.metrics import MetricStore
from vanehouse.sources.reports import publish_report
from vanehouse.sources.service import HttpService
from vanehouse.sources.table import Table
from vanehouse.sources.warehouse import Warehouse
from vanehouse.streaming.forecasts import latest_forecast_stream
from vanehouse.streaming.ingestion import ingestion_stream
from vanehouse.streaming.journal import StreamJob
from vanehouse.streaming.loading import load_stream
from vanehouse.streaming.monitoring import (
    ErrorStatusStream,
    document_volume_stream,
    warehouse_gauge_stream,
)

# Type converter and help text for each command parameter.
_ARGUMENTS = {
    "archive": (str, "folder of the archive"),
    "catch_up": (bool, "stop once everything that has arrived is processed"),
    "cities": (
        str,
        "Parquet entries: entry_id, city_name, latitude, longitude, region",
    ),
    "connections": (
        str,
        "JSON file: source_format, source_options, url and properties",
    ),
    "endpoint": (str, "address of the forecast service"),
    "exporter": (str, "name under which the metrics are recorded"),
    "folder": (
        str,
        "folder of exported tables, or of a live lake, warehouse and metrics",
    ),
    "interval": (float, "seconds between two runs"),
    "job": (str, "name of the job whose high-water mark is used"),
    "lake": (str, "folder of the lake"),
    "locations": (str, "JSON file or folder of the locations to fetch"),
    "lookback_minutes": (float, "how far behind its mark the load looks"),
    "metrics": (str, "folder of the metric history"),
    "name": (str, "name of a ready-made query"),
    "now": (
        datetime.fromisoformat,
        "end of the range, in UTC; by default the latest sample",
    ),
    "output": (
        str,
        "new folder for the whole result as Parquet, instead of showing its start",
    ),
    "polls": (str, "folder in which Parquet files of poll outcomes arrive"),
    "quarantine": (str, "folder of the table for refused records"),
    "range_minutes": (float, "length of the displayed range"),
    "reports": (str, "folder for the report tables"),
    "responses": (str, "Parquet folder of recorded answers"),
    "retention_hours": (float, "how far behind the newest fetch rows stay"),
    "runs": (int, "number of runs; by default the job goes on for ever"),
    "staged": (str, "folder in which Parquet files of staging rows arrive"),
    "strict": (bool, "fail on a record that breaks a rule instead of quarantining it"),
    "target": (str, "folder for the table that the stream keeps, and for its progress"),
    "warehouse": (str, "folder of the warehouse"),
}


def init(spark: SparkSession, warehouse: str, cities: str | None = None) -> None:
    """Create the warehouse and seed the city dimension. Idempotent."""
    tables = Warehouse(spark, warehouse)
    seeding.init_warehouse(tables, spark.read.parquet(cities) if cities else None)
    _print_json(n_cities=loading.check_dimension(tables))


def register(spark: SparkSession, locations: str, warehouse: str) -> None:
    """Insert configured locations that are missing from the city dimension."""
    locations_df = read_locations(spark, locations)
    _print_json(
        cities_added=seeding.register_locations(
            Warehouse(spark, warehouse), locations_df
        ).n_rows
    )


def check_service(
    spark: SparkSession, locations: str, endpoint: str, reports: str | None = None
) -> None:
    """Call the forecast API once per location, print the results, and fail if any is unusable."""
    profile_df = ingestion.check_service(
        _load_requests(spark, locations, endpoint), HttpService()
    )
    _print_rows(
        publish_report(profile_df, reports, "service_check") if reports else profile_df
    )
    if not profile_df.where("not reachable").isEmpty():
        raise SystemExit("the service gave no usable answer for some locations")


def poll(
    spark: SparkSession,
    locations: str,
    endpoint: str,
    lake: str,
    interval: float = POLL_SECONDS,
    runs: int | None = None,
) -> None:
    """Poll the forecast API for every location on a schedule and write responses to the lake."""
    requests_df = _load_requests(spark, locations, endpoint)
    target = Lake(spark, lake)

    def report_run(run: Run[ingestion.PollResult]) -> bool:
        _print_rows(run.result.tallies)
        return run.result.failed

    _monitor_runs(
        ingestion.poll_service(requests_df, HttpService(), target, interval, runs),
        report_run,
    )


def ingest(spark: SparkSession, responses: str, lake: str) -> None:
    """Ingest recorded API responses into the lake."""
    responses_df = spark.read.schema(RESPONSES).parquet(responses)
    counts_df = ingestion.ingest_responses(responses_df, Lake(spark, lake))
    totals_df = counts_df.selectExpr(
        "sum(success_count) AS successes",
        "sum(error_count) AS errors",
        "count_if(try_failed) AS failed_tries",
    )
    _print_json(**totals_df.first().asDict())


def load(spark: SparkSession, lake: str, warehouse: str, strict: bool = False) -> None:
    """Run a full load from the lake into the warehouse. Existing facts are left unchanged."""
    documents_df = Lake(spark, lake).documents()
    _print_json(
        **asdict(
            loading.load_documents(Warehouse(spark, warehouse), documents_df, strict)
        )
    )


def cycle(
    spark: SparkSession,
    lake: str,
    warehouse: str,
    interval: float = LOAD_SECONDS,
    runs: int | None = None,
) -> None:
    """Validate the warehouse, run a full load and report the result on a schedule."""
    load_runs = loading.run_scheduled_loads(
        Lake(spark, lake), Warehouse(spark, warehouse), interval, runs
    )
    _monitor_runs(load_runs, lambda run: _print_json(**asdict(run.result)))


def load_increment(
    spark: SparkSession,
    lake: str,
    warehouse: str,
    job: str = DEFAULT_JOB,
    lookback_minutes: float = 60,
) -> None:
    """Incrementally load documents after the job's high-water mark, then advance the mark."""
    source = Lake(spark, lake)
    lookback = timedelta(minutes=lookback_minutes)
    increment = loading.load_increment(
        Warehouse(spark, warehouse), source, job, lookback
    )
    _print_json(
        facts_inserted=increment.inserted.n_rows,
        new_mark=increment.new_mark.isoformat(),
    )


def ingest_and_load(
    spark: SparkSession, responses: str, lake: str, warehouse: str
) -> None:
    """Ingest recorded responses, load them into the fact table, and report volume per city."""
    responses_df = spark.read.schema(RESPONSES).parquet(responses)
    coverage_df = chain.ingest_and_load(
        responses_df, Lake(spark, lake), Warehouse(spark, warehouse)
    )
    _print_rows(publish_report(coverage_df, warehouse, "city_coverage"))


def load_database(spark: SparkSession, connections: str, quarantine: str) -> None:
    """Load from a document store into a relational warehouse, and call its promotion routine."""
    settings = json.loads(Path(connections).read_text(encoding="utf-8"))
    report = databases.load_into_database(
        databases.read_document_store(
            spark, settings["source_format"], settings["source_options"]
        ),
        Database(spark, settings["url"], settings.get("properties", {})),
        Table(spark, quarantine, QUARANTINE, optional=True),
        settings.get("promotion", databases.PROMOTION_CALL),
    )
    _print_json(**asdict(report))


def promote(spark: SparkSession, warehouse: str) -> None:
    """Promote pending staging rows to the fact table."""
    result = loading.promote_staging(Warehouse(spark, warehouse))
    _print_json(
        facts_inserted=result.inserted.n_rows,
        unknown_cities=result.unknown_cities.n_rows,
    )


def backfill(spark: SparkSession, warehouse: str) -> None:
    """Backfill staging rows that are marked processed but missing from the fact table."""
    result = upkeep.backfill_lost_facts(Warehouse(spark, warehouse))
    _print_json(
        facts_inserted=result.inserted.n_rows,
        unknown_cities=result.unknown_cities.n_rows,
    )


def compact(spark: SparkSession, warehouse: str) -> None:
    """Deduplicate the staging table and compact the fact table's small batches."""
    tables = Warehouse(spark, warehouse)
    compaction = upkeep.compact_staging(tables)
    tables.facts.compact()
    _print_json(rows_kept=compaction.rows_kept, rows_removed=compaction.rows_removed)


def archive_history(
    spark: SparkSession,
    lake: str,
    warehouse: str,
    archive: str,
    retention_hours: float = 168,
) -> None:
    """Move old documents, processed staging rows and superseded facts to the archive."""
    archive_tables = Archive(spark, archive)
    retention = timedelta(hours=retention_hours)
    archive_old_history(
        Lake(spark, lake), Warehouse(spark, warehouse), archive_tables, retention
    )
    _print_json(
        **{
            f"archived_{name}": table.count()
            for name, table in vars(archive_tables).items()
        }
    )


def build_marts(spark: SparkSession, warehouse: str) -> None:
    """Rebuild the current forecast and daily weather marts from the fact table."""
    tables = Warehouse(spark, warehouse)
    marts.build_current_forecast(tables)
    _print_json(city_days=marts.build_daily_weather(tables).count())


def merge_pending(spark: SparkSession, warehouse: str) -> None:
    """Merge pending staging rows into the current forecast mart."""
    tables = Warehouse(spark, warehouse)
    marts.merge_pending_forecasts(tables)
    tables.current_forecast.read().groupBy("change_kind").count().show()


def collect_metrics(
    spark: SparkSession,
    lake: str,
    warehouse: str,
    metrics: str,
    exporter: str = "default",
    interval: float = METRICS_SECONDS,
    runs: int | None = None,
) -> None:
    """Append lake and warehouse volume metrics to the metric history on a schedule."""
    sources = Lake(spark, lake), Warehouse(spark, warehouse)
    store = MetricStore(spark, metrics, exporter)
    collection_runs = monitoring.run_scheduled_collection(
        *sources, store, interval, runs
    )
    _monitor_runs(
        collection_runs, lambda run: _print_json(sample_time=run.time.isoformat())
    )


def dashboard(
    spark: SparkSession,
    metrics: str,
    reports: str,
    now: datetime | None = None,
    range_minutes: float = 60,
) -> None:
    """Refresh the dashboard tables and show the current metrics."""
    time_range = timedelta(minutes=range_minutes)
    samples_df = MetricStore(spark, metrics).samples_around(now, time_range)
    monitoring.refresh_dashboard(samples_df, reports, now, time_range)[
        "current_figures"
    ].show()


def explore(spark: SparkSession, lake: str, reports: str) -> None:
    """Write the lake profiling report and show its summary statistics."""
    statistics_df = write_lake_report(Lake(spark, lake).documents(), reports)[
        "statistics"
    ]
    summary_df = statistics_df.where("statistic RLIKE '^(total|hourly|precipitation)_'")
    summary_df.drop("city").show(truncate=False)


def stream_ingest(
    spark: SparkSession,
    responses: str,
    lake: str,
    interval: float = POLL_SECONDS,
    catch_up: bool = False,
) -> None:
    """Ingest API response files into the lake as they arrive."""
    stream_df = build_file_stream_reader(spark, RESPONSES).parquet(responses)
    _run_stream(ingestion_stream(stream_df, Lake(spark, lake), interval), catch_up)


def stream_load(
    spark: SparkSession,
    lake: str,
    warehouse: str,
    interval: float = LOAD_SECONDS,
    catch_up: bool = False,
) -> None:
    """Load documents into the warehouse as they arrive in the lake."""
    stream_df = Lake(spark, lake).document_stream()
    tables = Warehouse(spark, warehouse)
    _run_stream(load_stream(stream_df, tables, interval_seconds=interval), catch_up)


def stream_metrics(
    spark: SparkSession,
    lake: str,
    warehouse: str,
    metrics: str,
    exporter: str = "default",
    interval: float = METRICS_SECONDS,
    catch_up: bool = False,
) -> None:
    """Update the metric history from the document stream and warehouse commits."""
    sources = Lake(spark, lake).document_stream(), Warehouse(spark, warehouse)
    store = MetricStore(spark, metrics, exporter)
    _run_stream(warehouse_gauge_stream(*sources, store, interval), catch_up)


def stream_volume(
    spark: SparkSession,
    lake: str,
    target: str,
    interval: float = METRICS_SECONDS,
    catch_up: bool = False,
) -> None:
    """Maintain streaming document counts per city and fetch hour."""
    _run_stream(
        document_volume_stream(Lake(spark, lake).document_stream(), target, interval),
        catch_up,
    )


def stream_errors(
    spark: SparkSession,
    polls: str,
    target: str,
    interval: float = METRICS_SECONDS,
    catch_up: bool = False,
) -> None:
    """Maintain each source's error count and status colour from a stream of poll results."""
    stream_df = build_file_stream_reader(spark, POLLS).parquet(polls)
    _run_stream(ErrorStatusStream(stream_df, target, interval), catch_up)


def stream_forecast(
    spark: SparkSession,
    staged: str,
    warehouse: str,
    target: str,
    interval: float = LOAD_SECONDS,
    catch_up: bool = False,
) -> None:
    """Maintain the latest forecast per city and hour from a stream of staging rows."""
    stream_df = build_file_stream_reader(spark, STAGING).parquet(staged)
    cities_df = Warehouse(spark, warehouse).cities.read()
    _run_stream(
        latest_forecast_stream(stream_df, cities_df, target, interval), catch_up
    )


def query(
    spark: SparkSession, name: str, folder: str, output: str | None = None
) -> None:
    """Run a predefined query."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(f"there is no query named {name}\n\n{_format_query_list()}")
    result_df = queries[name](spark, folder)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


_COMMANDS = (
    init,
    register,
    check_service,
    poll,
    ingest,
    stream_ingest,
    load,
    cycle,
    load_increment,
    stream_load,
    ingest_and_load,
    load_database,
    promote,
    backfill,
    compact,
    archive_history,
    build_marts,
    merge_pending,
    stream_forecast,
    collect_metrics,
    stream_metrics,
    stream_volume,
    stream_errors,
    dashboard,
    explore,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Parameters with defaults become options."""
    parser = argparse.ArgumentParser(
        prog="vanehouse", description="Hourly forecasts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        command_name = command.__name__.replace("_", "-")
        description = command.__doc__
        subparser = subparsers.add_parser(
            command_name,
            help=description,
            description=description,
            epilog=_format_query_list() if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            (arg_type, help_text), option = (
                _ARGUMENTS[name],
                f"--{name.replace('_', '-')}",
            )
            if parameter.default is parameter.empty:
                subparser.add_argument(name, type=arg_type, help=help_text)
            elif arg_type is bool:
                subparser.add_argument(option, action="store_true", help=help_text)
            else:
                subparser.add_argument(
                    option, type=arg_type, default=parameter.default, help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    command(build_session(f"vanehouse {command.__name__}"), **arguments)


def _format_query_list() -> str:
    lines = [
        f"  {name:26}{func.__doc__.splitlines()[0]}"
        for name, func in all_queries().items()
    ]
    return "\n".join(["queries:", *lines])


def _load_requests(spark: SparkSession, locations: str, endpoint: str) -> DataFrame:
    return build_requests(read_locations(spark, locations, strict=True), endpoint)


def _run_stream(job: StreamJob, catch_up: bool) -> None:
    if catch_up:
        job.catch_up()
    else:
        job.run()


def _monitor_runs(
    runs: Iterable[Run], report_run: Callable[[Run], bool | None]
) -> None:
    """Report every run, then exit with an error if any raised or ``report_run`` returned True."""
    n_failed = 0
    for run in runs:
        if run.error:
            _print_json(run_time=run.time.isoformat(), error=type(run.error).__name__)
        n_failed += bool(run.error or report_run(run))
    if n_failed:
        raise SystemExit(f"failed runs: {n_failed}")


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        _print_json(**row.asDict())


def _print_json(**fields: object) -> None:
    print(json.dumps(fields, default=str), flush=True)
