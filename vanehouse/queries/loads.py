"""Warehouse load queries: end-to-end jobs and their individual steps."""

import uuid
from dataclasses import astuple, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, greatest, lit

from vanehouse.functions.times import time_literal
from vanehouse.operators import promotion, series, staging, volumes, watermarks
from vanehouse.operators.rows import (
    collect_distinct_dates,
    global_max,
    create_literal_df,
    union_all,
)
from vanehouse.plans import archive, chain, databases, loading, upkeep
from vanehouse.schemas import (
    FACT_KEY,
    INT,
    LONG,
    MEASURE_SUM,
    RECORD_VALUE_COLUMNS,
    struct_of,
)
from vanehouse.session import checkpoint_dataframe, new_scratch_path
from vanehouse.sources.database import Database, embedded_database
from vanehouse.sources.dataset import TABLES, Dataset
from vanehouse.sources.lake import Lake
from vanehouse.sources.warehouse import Warehouse
from vanehouse.streaming.loading import load_stream

HOURLY_LOAD_JOB = "lake_hourly_load"

_STAR_SCHEMA_TABLES = ("cities", "staging", "facts")


def transform_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main batch load over the whole lake and return all facts, flagging the new ones."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy(*_STAR_SCHEMA_TABLES)
    is_new = col("id") > warehouse.facts.last_id()
    loading.load_documents(warehouse, dataset.read("documents"))
    return warehouse.facts.read().drop("created_at").withColumn("is_new", is_new)


def scheduled_load_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run two scheduled full-load cycles and return their reports; the second inserts no facts."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy(*_STAR_SCHEMA_TABLES)
    reports = [
        (
            cycle_number,
            *astuple(loading.run_cycle(warehouse, dataset.read("documents"))),
        )
        for cycle_number in (1, 2)
    ]
    column_types = {field.name: LONG for field in fields(loading.CycleReport)}
    return create_literal_df(
        spark, struct_of(cycle_number=INT, **column_types), reports
    )


def responses_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load API responses into an empty lake and warehouse, and summarise the facts per city."""
    dataset = Dataset(spark, folder)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    return chain.ingest_and_load(
        dataset.read("responses"), lake, dataset.working_copy("cities")
    )


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load incrementally from the hourly job's watermark and count inserted facts per document."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("cities", "facts", "watermarks")
    result = loading.load_increment(warehouse, dataset.working_lake(), HOURLY_LOAD_JOB)
    insert_counts = result.inserted.rows.groupBy(
        col("source_doc_id").alias("doc_id")
    ).agg(count("*").alias("inserted_rows"))
    counts_by_doc = (
        result.documents.select("doc_id")
        .join(insert_counts, "doc_id", "left")
        .fillna(0)
    )
    return counts_by_doc.withColumn("new_mark", time_literal(result.new_mark))


def incremental_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the incremental load, returning the selected documents and the next watermark."""
    dataset = Dataset(spark, folder)
    watermark = watermarks.get_watermark(dataset.read("watermarks"), HOURLY_LOAD_JOB)
    since = watermark - watermarks.DEFAULT_LOOKBACK
    summary = dataset.working_copy().lake_summary
    documents = dataset.working_lake().fetched_after(since, summary)
    new_watermark = greatest(
        time_literal(watermark), global_max(documents, "ingestion_timestamp")
    )
    return documents.select(
        "doc_id", "city", "ingestion_timestamp", new_watermark.alias("new_mark")
    )


def stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lake into the warehouse and return the inserted facts."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("cities", "facts")
    is_new = col("id") > warehouse.facts.last_id()
    load_stream(dataset.stream("documents"), warehouse).catch_up()
    return warehouse.facts.read().where(is_new).select(*FACT_KEY, *RECORD_VALUE_COLUMNS)


def append_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the lake's hourly records and return the appended rows."""
    dataset = Dataset(spark, folder)
    staged = loading.stage_documents(
        dataset.working_copy("staging"), dataset.read("documents")
    )
    return staged.accepted.rows.drop("created_at", "batch_start")


def promote_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Promote the pending staging rows and return the inserted facts."""
    promoted = loading.promote_staging(
        Dataset(spark, folder).working_copy(*_STAR_SCHEMA_TABLES)
    )
    return promoted.inserted.rows.drop("created_at")


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a promotion between its two writes, rerun it, and reconcile the facts per city."""
    interrupted = Dataset(spark, folder).working_copy(*_STAR_SCHEMA_TABLES)
    is_preexisting = col("id") <= interrupted.facts.last_id()
    loading.insert_pending(interrupted)

    reopened = Warehouse(spark, interrupted.path)
    loading.promote_staging(reopened)
    by_city = reopened.facts.read().groupBy("city_id")
    return by_city.agg(
        count_if(is_preexisting).alias("facts_before"),
        count("*").alias("facts_after"),
        count_distinct("id").alias("distinct_ids"),
        F.sum("temperature_2m").cast(MEASURE_SUM).alias("temperature_sum"),
        lit(reopened.staging.pending().count()).cast(LONG).alias("remaining_staging"),
    )


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Promote the pending rows, then count inserted facts, total facts and rows still pending."""
    warehouse = Dataset(spark, folder).working_copy(*_STAR_SCHEMA_TABLES)
    facts_before = warehouse.facts.count()
    loading.promote_staging(warehouse)
    counts = loading.get_post_load_counts(warehouse, facts_before)
    return create_literal_df(
        spark, struct_of(**dict.fromkeys(counts, LONG)), [counts.values()]
    )


def backfill_lost_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill rows that were flagged as processed but never loaded, and return the new facts."""
    backfill = upkeep.backfill_lost_facts(
        Dataset(spark, folder).working_copy(*_STAR_SCHEMA_TABLES)
    )
    return backfill.inserted.rows.select(*FACT_KEY, *RECORD_VALUE_COLUMNS, "repaired")


def compact_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging table deduplicated to one row per key and ``processed`` flag."""
    compaction = upkeep.compact_staging(Dataset(spark, folder).working_copy("staging"))
    return compaction.rows.drop("batch_start")


def archive_old_history(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows over a week old and no longer needed, and return every row's archive status."""
    dataset = Dataset(spark, folder)
    cold_store = archive.Archive(spark, new_scratch_path(spark, "archive"))
    lake = dataset.working_lake()
    warehouse = dataset.working_copy(*_STAR_SCHEMA_TABLES)
    archive.archive_old_history(lake, warehouse, cold_store)

    def tag_archive_status(
        table: str, live_df: DataFrame, id_column: str
    ) -> list[DataFrame]:
        archive_table = getattr(cold_store, table)
        columns = (
            lit(TABLES[table][0]).alias("table_name"),
            col(id_column).cast("string").alias("row_id"),
            col(archive_table.dated_by).alias("ingestion_time"),
        )
        return [
            live_df.select(*columns, lit(False).alias("archived")),
            archive_table.read().select(*columns, lit(True).alias("archived")),
        ]

    return union_all(
        [
            *tag_archive_status("documents", lake.documents(), "doc_id"),
            *tag_archive_status("staging", warehouse.staging.read(), "id"),
            *tag_archive_status("facts", warehouse.facts.read(), "id"),
        ]
    )


def store_facts_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Partition facts by ingestion date, overwrite the latest partition and summarise each date."""
    dataset = Dataset(spark, folder)
    facts = dataset.read("facts")
    table = dataset.working_copy().facts
    table.append(facts)
    last_day = collect_distinct_dates(facts, "ingestion_time")[-1:]
    table.replace(table.read(days=last_day), days=last_day)
    return volumes.compute_daily_coverage(table.read_between())


def write_jdbc(
    spark: SparkSession,
    folder: str,
    database: Database | None = None,
    table: str | None = None,
) -> DataFrame:
    """Write the pending rows to a new ``table`` in ``database`` over JDBC and read them back.

    ``database`` defaults to an embedded database, which works only in a single process. If
    ``table`` is omitted, a unique table name is generated for each export.
    """
    if database is None:
        with embedded_database(spark) as embedded_db:
            return checkpoint_dataframe(write_jdbc(spark, folder, embedded_db, table))
    table = table or f"pending_hours_{uuid.uuid4().hex[:12]}"
    return databases.export_staging_rows(pending_rows(spark, folder), database, table)


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive fact ids to the pending rows, ordered by ingestion time, city and hour."""
    last_id = Dataset(spark, folder).read("facts").agg(F.max("id")).first()[0] or 0
    sort_columns = ["ingestion_time", "city_name", "observation_time", "id"]
    with_ids = series.assign_ids(
        pending_rows(spark, folder), sort_columns, last_id, "new_id"
    )
    return with_ids.select(col("id").alias("staging_id"), "new_id")


def read_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored facts using the warehouse reader."""
    return Dataset(spark, folder).working_copy("facts").facts.read()


def pending_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging rows pending promotion."""
    return staging.pending_rows(Dataset(spark, folder).read("staging"))


def resolve_city_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the city id of each pending row, dropping rows with unknown cities."""
    cities = Dataset(spark, folder).read("cities")
    return promotion.resolve_city_ids(pending_rows(spark, folder), cities)


def dedupe_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the pending rows by fact key, without excluding keys already loaded."""
    deduplicated = promotion.dedupe_batch(resolve_city_ids(spark, folder))
    return deduplicated.select("id", *FACT_KEY, *RECORD_VALUE_COLUMNS)


def new_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the promotion, returning the staging rows that would be inserted as facts."""
    return promotion.new_facts(
        dedupe_batch(spark, folder), Dataset(spark, folder).read("facts")
    )


def mark_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Mark all pending staging rows as processed and return every row's ``processed`` flag."""
    table = Dataset(spark, folder).working_copy("staging").staging
    table.mark_processed(table.version())
    return table.read().select("id", "processed")
