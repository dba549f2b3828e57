"""Load lake documents through staging into the fact table.

A load commits in a fixed order: staging and quarantine, facts, the ``processed`` flags, and finally
the watermark. Facts are inserted only if their key does not exist yet, so a load that fails at
any point can safely be rerun.
"""

import logging
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from vanehouse.functions.times import time_literal, utc_now
from vanehouse.operators import promotion
from vanehouse.operators.constraints import ConstraintError
from vanehouse.operators.rows import collect_distinct_dates, create_literal_df
from vanehouse.operators.staging import (
    BatchSize,
    build_quarantine_rows,
    build_staging_rows,
)
from vanehouse.operators.watermarks import DEFAULT_JOB, DEFAULT_LOOKBACK, get_watermark
from vanehouse.plans.cadence import (
    LOAD_SECONDS,
    RETRY_SECONDS,
    Run,
    run_periodically,
    run_with_single_retry,
)
from vanehouse.plans.seeding import set_watermark
from vanehouse.schemas import LOAD_RUNS, LOADED_DOCUMENTS
from vanehouse.session import checkpoint_dataframe, run_concurrently, written
from vanehouse.sources.lake import Lake
from vanehouse.sources.table import Batch, Table, TableVersion
from vanehouse.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingResult:
    """The input document count and the accepted and quarantined record batches."""

    n_documents: int
    accepted: Batch
    quarantined: Batch


@dataclass(frozen=True)
class PromotionResult:
    """The facts inserted from the staging version ``seen``, and the unmatched city names."""

    inserted: Batch
    unknown_cities: Batch
    seen: TableVersion


@dataclass(frozen=True)
class LoadReport:
    """Counts for one load. Unmatched city names are stored in the ``unknown_cities`` table."""

    documents_read: int
    records_transformed: int
    rows_staged: int
    rows_quarantined: int
    facts_inserted: int
    unknown_cities: int


@dataclass(frozen=True)
class CycleReport:
    """Counts for one scheduled load cycle, including post-load warehouse row counts."""

    n_cities: int
    documents_read: int
    rows_staged: int
    rows_quarantined: int
    rows_processed: int
    total_fact: int
    remaining_staging: int


@dataclass(frozen=True)
class IncrementalLoadResult:
    """The selected documents, inserted facts and new watermark of an incremental load."""

    documents: DataFrame
    inserted: Batch
    new_mark: datetime


def stage_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    *,
    strict: bool = False,
    name: str | None = None,
) -> StagingResult:
    """Append the hourly records of ``documents`` to staging as one batch, including duplicates.

    Records that violate a constraint are quarantined; if ``strict``, they fail the job before
    anything is appended. A batch with a ``name`` is written at most once.
    """
    now, base = utc_now(), warehouse.staging.version()
    last_id = warehouse.staging.last_id(base)
    invalid_rows = build_quarantine_rows(documents, now)
    if strict and (record := invalid_rows.first()):
        violations = ", ".join(
            f"{v.column_name} {v.rule_name}" for v in record.violations
        )
        raise ConstraintError(
            f"document {record.source_doc_id} breaks staging rules: {violations}"
        )

    def write_staging() -> tuple[int, Batch]:
        batch_size = BatchSize.of(documents)
        staging_rows = build_staging_rows(documents, batch_size, last_id, now)
        return batch_size.n_documents, warehouse.staging.append(
            staging_rows, base, name=name
        )

    def write_quarantine() -> Batch:
        return warehouse.quarantine.append(invalid_rows, name=name)

    staged, quarantined = run_concurrently(
        warehouse.spark, write_staging, write_quarantine
    )
    return StagingResult(*staged, quarantined)


def unstored_facts(
    warehouse: Warehouse,
    base: TableVersion,
    names: DataFrame | promotion.StagingBounds,
    resolved: DataFrame,
) -> DataFrame:
    """Build the facts missing from version ``base`` for staging rows ``resolved`` to a ``city_id``.

    ``names`` is the ``summarize_staged_cities`` output for those rows, or the bounds derived from
    it. Existing facts are read only for the dates within those bounds.
    """
    bounds = (
        names
        if isinstance(names, promotion.StagingBounds)
        else promotion.StagingBounds.of(names)
    )
    existing_facts = bounds.rivals(warehouse.facts.read(base, bounds.days))
    # Join before deduplicating so both steps share one sort and no task sorts a whole input file.
    deduplicated = promotion.dedupe_batch(
        promotion.new_facts(resolved.drop("created_at"), existing_facts)
    )
    id_offset = warehouse.facts.last_id(base) + 1 - (bounds.first_id or 0)
    return promotion.to_fact_rows(deduplicated, id_offset, utc_now())


def report_unknown_cities(
    warehouse: Warehouse,
    names: DataFrame,
    known_cities: DataFrame,
    batch_name: str | None = None,
) -> Batch:
    """Log the cities in ``names`` missing from ``known_cities``, with their dropped row counts."""
    # Aggregate to one row per name before the join to avoid skew from frequent names.
    row_counts = names.groupBy("city_name").agg(F.sum("n_rows").alias("n_rows"))
    unmatched = row_counts.dropna(subset="city_name").join(
        known_cities, "city_name", "left_anti"
    )
    timestamped = unmatched.withColumn("created_at", time_literal(utc_now()))
    return warehouse.unknown_cities.append(timestamped, name=batch_name)


def insert_pending(warehouse: Warehouse) -> PromotionResult:
    """Run the first promotion step: insert new facts without marking staging rows as processed.

    A rerun compares against existing facts again, so it picks up cities added in the meantime.
    Most rows in a recurring load already exist, so keys are compared before shuffling full rows.
    """
    staging_version = warehouse.staging.version()
    base = warehouse.facts.version()
    pending = warehouse.staging.pending(staging_version)
    cities = warehouse.cities.read()
    city_summary = checkpoint_dataframe(
        promotion.summarize_staged_cities(pending, by_stretch=True)
    )

    def insert_facts() -> Batch:
        bounds = promotion.StagingBounds.of(city_summary)
        existing_facts = bounds.rivals(warehouse.facts.read(base, bounds.days))
        incomplete_fetches = written(
            promotion.find_incomplete_fetches(city_summary, cities, existing_facts)
        )
        resolved = promotion.resolve_city_ids(
            promotion.prefilter_by_fetches(pending, incomplete_fetches), cities
        )
        return warehouse.facts.append(
            unstored_facts(warehouse, base, bounds, resolved), base
        )

    def log_unknown_cities() -> Batch:
        return report_unknown_cities(
            warehouse,
            city_summary,
            cities,
            warehouse.staging.backlog_name(staging_version),
        )

    return PromotionResult(
        *run_concurrently(warehouse.spark, insert_facts, log_unknown_cities),
        staging_version,
    )


def promote_staging(warehouse: Warehouse) -> PromotionResult:
    """Insert one fact per new key in the pending rows, then mark all those rows as processed.

    Duplicates and rows with unknown cities are marked too. Rows staged concurrently stay pending.
    """
    result = insert_pending(warehouse)
    warehouse.staging.mark_processed(result.seen)
    return result


def load_documents(
    warehouse: Warehouse, documents: DataFrame, strict: bool = False
) -> LoadReport:
    """Stage ``documents`` and promote them along with any rows already pending."""
    staged = stage_documents(warehouse, documents, strict=strict)
    promoted = promote_staging(warehouse)
    return LoadReport(
        documents_read=staged.n_documents,
        records_transformed=staged.accepted.n_rows + staged.quarantined.n_rows,
        rows_staged=staged.accepted.n_rows,
        rows_quarantined=staged.quarantined.n_rows,
        facts_inserted=promoted.inserted.n_rows,
        unknown_cities=promoted.unknown_cities.n_rows,
    )


def check_dimension(warehouse: Warehouse) -> int:
    """Return the city count. An unreadable dimension raises an error; an empty one does not.

    Parquet can count rows from metadata alone, so the required columns are hashed to force a read.
    """
    max_hash = F.max(xxhash64("city_id", "city_name"))
    return warehouse.cities.read().agg(count("*"), max_hash).first()[0]


def get_post_load_counts(
    warehouse: Warehouse, initial_fact_count: int
) -> dict[str, int]:
    """Count newly inserted facts, total facts and pending staging rows in the committed tables."""
    fact_count = warehouse.facts.count()
    return {
        "rows_processed": fact_count - initial_fact_count,
        "total_fact": fact_count,
        "remaining_staging": warehouse.staging.pending().count(),
    }


def run_cycle(
    warehouse: Warehouse,
    documents: DataFrame,
    run_id: str | None = None,
    retry_seconds: float = RETRY_SECONDS,
    after_staging: Callable[[], object] = lambda: None,
) -> CycleReport:
    """Run one scheduled load: check the dimension, stage, promote and report.

    Each step is retried once on failure. A scheduler that passes its ``run_id`` can also rerun
    the whole cycle without staging the documents twice.
    """
    batch_name = run_id or uuid.uuid4().hex
    n_cities = run_with_single_retry(lambda: check_dimension(warehouse), retry_seconds)
    staged = run_with_single_retry(
        lambda: stage_documents(warehouse, documents, name=batch_name), retry_seconds
    )
    after_staging()
    initial_fact_count = run_with_single_retry(warehouse.facts.count, retry_seconds)
    run_with_single_retry(lambda: promote_staging(warehouse), retry_seconds)
    return CycleReport(
        n_cities=n_cities,
        documents_read=staged.n_documents,
        rows_staged=staged.accepted.n_rows,
        rows_quarantined=staged.quarantined.n_rows,
        **get_post_load_counts(warehouse, initial_fact_count),
    )


def run_scheduled_loads(
    lake: Lake,
    warehouse: Warehouse,
    interval_seconds: float = LOAD_SECONDS,
    runs: int | None = None,
    **cycle_options: object,
) -> Iterator[Run[CycleReport]]:
    """Call ``run_cycle`` at a fixed interval, recording each run and continuing after failures."""

    def run_load(_: datetime) -> CycleReport:
        return run_cycle(warehouse, lake.documents(), **cycle_options)

    for run in run_periodically(run_load, interval_seconds, runs):
        error_kind = type(run.error).__name__ if run.error else None
        run_record = (
            run.time,
            not run.error,
            error_kind,
            run.result and run.result.rows_processed,
        )
        try:
            load_runs(lake).append(
                create_literal_df(lake.spark, LOAD_RUNS, [run_record])
            )
        except Exception:
            _log.exception("the run of %s could not be recorded", run.time)
        yield run


def load_runs(lake: Lake) -> Table:
    """Return the ``run_scheduled_loads`` log, stored in the lake to survive warehouse outages."""
    return Table(lake.spark, f"{lake.path}/load_runs", LOAD_RUNS, optional=True)


def load_increment(
    warehouse: Warehouse,
    lake: Lake,
    job: str = DEFAULT_JOB,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> IncrementalLoadResult:
    """Load documents fetched after the ``job`` watermark minus ``lookback``, then advance it.

    Documents from earlier incremental loads are selected again but not restaged.
    """
    watermark = get_watermark(warehouse.watermarks.read(), job)
    load_log = warehouse.loaded_documents
    documents = lake.fetched_after(watermark - lookback, warehouse.lake_summary)
    document_keys = written(documents.select(*LOADED_DOCUMENTS.names))
    max_ingestion_time = document_keys.agg(F.max("ingestion_timestamp")).first()[0]
    loaded_keys = load_log.read(
        days=collect_distinct_dates(document_keys, "ingestion_timestamp")
    )
    loaded_keys = loaded_keys.where(
        col("ingestion_timestamp") > time_literal(watermark - lookback)
    )

    stage_documents(
        warehouse, documents.join(loaded_keys, LOADED_DOCUMENTS.names, "left_anti")
    )
    inserted = promote_staging(warehouse).inserted
    load_log.append(
        document_keys.join(loaded_keys, LOADED_DOCUMENTS.names, "left_anti")
    )
    new_watermark = max(watermark, max_ingestion_time or watermark)
    set_watermark(warehouse, job, new_watermark)
    return IncrementalLoadResult(documents, inserted, new_watermark)
