"""Check that streams match batch results across restarts, late data, replays and failures."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from time import sleep

import pytest

from tests import odd_tables
from tests.support import (
    Stopped,
    assert_tables_equal,
    at,
    backdate,
    body,
    write_stream_file,
    document,
    create_df,
    response,
    run_sql,
    staged,
    fail_next_call,
    values,
)
from vanehouse.operators import gauges
from vanehouse.operators.rows import union_all
from vanehouse.plans import ingestion, loading
from vanehouse.queries import forecasts_sql, monitoring_sql
from vanehouse.sources.dataset import TABLES, Dataset
from vanehouse.sources.files import build_file_stream_reader
from vanehouse.sources.lake import Lake
from vanehouse.sources.metrics import MetricStore
from vanehouse.streaming.forecasts import latest_forecast_stream
from vanehouse.streaming.ingestion import ingestion_stream
from vanehouse.streaming.loading import load_stream
from vanehouse.streaming.monitoring import (
    ErrorStatusStream,
    document_volume_stream,
    gauge_stream,
    warehouse_gauge_stream,
)


@pytest.fixture
def arriving(spark, tmp_path):
    """Return a factory that writes input files and streams them one per micro-batch.

    After the first call for a table, new files are backdated 30 days to mimic restored files.
    """

    def create_stream(table, *batches):
        days_old = 30 if (tmp_path / table).exists() else 0
        (tmp_path / table).mkdir(exist_ok=True)
        for rows in batches:
            write_stream_file(tmp_path / table, table, rows, days_old)
        reader = build_file_stream_reader(spark, TABLES[table][1]).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(tmp_path / table))

    return create_stream


def split_into_two_batches(rows):
    """Randomly split rows into two files for the first run and a third for after a restart."""
    shuffled = random.Random(5).sample(rows, len(rows))
    return [shuffled[0::3], shuffled[1::3]], [shuffled[2::3]]


def test_responses_load_into_lake_and_warehouse_exactly_once(
    spark, seeded, arriving, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"))
    for files in split_into_two_batches(odd_tables.RESPONSES):
        ingestion_stream(arriving("responses", *files), lake).catch_up()
        load_stream(lake.document_stream(), seeded).catch_up()
    stored_ids, failed_ids = (
        values(df, "response_id") for df in (lake.documents(), lake.failures())
    )
    assert stored_ids == [-3, *range(9, 19), 32]
    assert failed_ids == list(range(19, 32))
    assert (seeded.staging.read().count(), seeded.facts.read().count()) == (15, 9)


def test_readers_see_each_document_once_with_mixed_batch_and_stream_ingestion(
    spark, seeded, arriving, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"))
    for run_index in range(3):
        responses = [response(run_index, body()), response(10 + run_index, "", 503)]
        if run_index == 1:
            ingestion_stream(arriving("responses", responses), lake).catch_up()
        else:
            ingestion.ingest_responses(create_df(spark, "responses", responses), lake)
        load_stream(lake.document_stream(), seeded).catch_up()
    assert values(lake.documents(), "response_id") == [0, 1, 2]
    assert values(lake.failures(), "response_id") == [10, 11, 12]
    assert Dataset(spark, tmp_path).read("documents").count() == 3
    assert (seeded.staging.count(), seeded.facts.count()) == (9, 9)
    report = loading.load_documents(seeded, lake.documents())
    assert (report.documents_read, report.facts_inserted) == (3, 0)


def test_lake_and_export_streams_read_backdated_files(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    export_path = tmp_path / "raw_weather.parquet"
    for days_old in (0, 30):
        documents = [document("a", fetched=at(-24 * days_old))]
        write_stream_file(export_path, "documents", documents, days_old)
        lake.append(create_df(spark, "documents", documents))
        backdate(min(Path(lake.path).glob("documents/*/*.parquet")), days_old)
        combined_df = union_all(
            [Dataset(spark, tmp_path).stream("documents"), lake.document_stream()]
        )
        job = document_volume_stream(combined_df, str(tmp_path / "out"))
        job.catch_up()
    assert values(job.table.read(), "n_documents") == [2, 2]


def test_late_documents_load_and_deduplication_keeps_first_arrival(
    spark, seeded, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.create()
    initial_documents = [document("b"), document("c", "Nowhere"), document("d", None)]
    for batch in (
        [],
        initial_documents,
        [document("a"), document("late", fetched=at(-24 * 90))],
    ):
        lake.append(create_df(spark, "documents", batch))
        load_stream(lake.document_stream(), seeded).catch_up()
    assert values(seeded.facts.read(), "source_doc_id") == ["b"] * 3 + ["late"] * 3
    assert values(seeded.quarantine.read(), "source_doc_id") == ["d"] * 3
    assert values(seeded.unknown_cities.read(), "city_name", "n_rows") == [
        ("Nowhere", 3)
    ]


@pytest.mark.parametrize("table", ["quarantine", "staging", "facts"])
def test_load_resumes_without_duplicates_after_failure(
    seeded, arriving, monkeypatch, table
):
    fail_next_call(monkeypatch, getattr(seeded, table), "publish")
    with pytest.raises(Stopped):
        load_stream(
            arriving("documents", [document("a"), document("b", None)]), seeded
        ).catch_up()
    load_stream(
        arriving("documents", [document("c", fetched=at(1))]), seeded
    ).catch_up()
    for output_table in (seeded.staging, seeded.facts):
        assert values(output_table.read(), "source_doc_id") == ["a"] * 3 + ["c"] * 3
    assert values(seeded.quarantine.read(), "source_doc_id") == ["b"] * 3


def test_batch_replay_is_idempotent(seeded, arriving):
    load_stream(arriving("documents", [document("a")]), seeded).catch_up()
    # Without its commit log entry, Spark treats the batch as incomplete and replays it.
    commits_dir = Path(seeded.path) / "streams/lake/checkpoint/commits"
    for commit_file in commits_dir.iterdir():
        commit_file.unlink()
    load_stream(arriving("documents"), seeded).catch_up()
    assert (commits_dir / "0").exists()
    assert (seeded.staging.read().count(), seeded.facts.read().count()) == (3, 3)


def test_document_volumes_match_batch_result(folders, arriving, tmp_path, monkeypatch):
    before_restart, after_restart = split_into_two_batches(odd_tables.DOCUMENTS)
    job = document_volume_stream(
        arriving("documents", *before_restart), str(tmp_path / "out")
    )
    fail_next_call(monkeypatch, job.table, "publish")
    with pytest.raises(Stopped):
        job.catch_up()
    job.catch_up()
    document_volume_stream(
        arriving("documents", *after_restart), str(tmp_path / "out")
    ).catch_up()
    expected = run_sql(monitoring_sql.STREAM_DOCUMENT_VOLUME, folders["odd"])
    assert_tables_equal(job.table.read().toArrow(), expected)


def test_merge_reads_only_new_batches_despite_sink_log_compaction(
    arriving, settings, tmp_path
):
    settings("spark.sql.streaming.fileSink.log.compactInterval", 3)
    settings("spark.sql.streaming.fileSink.log.cleanupDelay", 0)
    settings("spark.sql.streaming.minBatchesToRetain", 1)
    n_documents = 0
    for n_batches in (2, 1, 1, 7):
        stream_df = arriving("documents", *[[document("a")]] * n_batches)
        job = document_volume_stream(stream_df, str(tmp_path / "ünï code"))
        job.journal.writer().trigger(availableNow=True).start().awaitTermination()
        assert len(job.journal.unsettled(job.table).rows.inputFiles()) == n_batches
        job.catch_up()
        n_documents += n_batches
        assert values(job.table.read(), "n_documents") == [n_documents]
        assert job.journal.unsettled(job.table) is None


def test_polls_are_deduplicated_across_batches_and_restarts(
    spark, folders, arriving, tmp_path
):
    polls = Dataset(spark, folders["odd"]).read("polls").toArrow().to_pylist()
    for files in split_into_two_batches(polls * 2):
        job = ErrorStatusStream(arriving("polls", *files), str(tmp_path / "out"))
        job.catch_up()
    expected = run_sql(monitoring_sql.STREAM_ERROR_STATUS, folders["odd"])
    assert_tables_equal(
        job.table.read().select(*expected.schema.names).toArrow(), expected
    )


def test_older_forecast_never_overwrites_newer(spark, folders, arriving, tmp_path):
    dataset = Dataset(spark, folders["sf0.001"])
    for files in split_into_two_batches(dataset.read("staging").toArrow().to_pylist()):
        staging_df = arriving("staging", *files)
        job = latest_forecast_stream(
            staging_df, dataset.read("cities"), str(tmp_path / "out")
        )
        job.catch_up()
    expected = run_sql(forecasts_sql.STREAM_LATEST_FORECAST, dataset.folder)
    assert_tables_equal(
        job.table.read().withColumnRenamed("id", "staging_id").toArrow(), expected
    )


def test_gauges_keep_running_totals_across_restarts(spark, folders, arriving, tmp_path):
    store = MetricStore(spark, str(tmp_path / "metrics"))
    rows_by_table = {
        name: getattr(odd_tables, name.upper())
        for name in ("documents", "staging", "facts")
    }
    for run_index in range(2):
        streams = [
            arriving(table, *split_into_two_batches(rows_by_table[table])[run_index])
            for table in rows_by_table
        ]
        gauge_stream(
            *streams, create_df(spark, "cities", odd_tables.CITIES), store
        ).catch_up()
    history_df = store.samples.read()
    timestamps = sorted(set(values(history_df, "sample_time")))
    assert len(timestamps) >= 2
    latest_df = history_df.where(f"sample_time = TIMESTAMP_NTZ '{timestamps[-1]}'")
    expected = run_sql(monitoring_sql.STREAM_METRICS, folders["odd"])
    assert_tables_equal(latest_df.select(*expected.schema.names).toArrow(), expected)


def test_backlog_gauge_decreases_after_promotion(spark, seeded, arriving, tmp_path):
    store = MetricStore(spark, str(tmp_path / "metrics"))
    job = warehouse_gauge_stream(arriving("documents"), seeded, store)
    seeded.staging.append(create_df(spark, "staging", [staged(1), staged(2)]))
    job.catch_up()
    loading.promote_staging(seeded)
    arriving("documents", [document("a")])
    job.catch_up()

    def get_history(metric):
        samples_df = store.samples.read().where(f"metric = '{metric}'")
        return [value for _, value in values(samples_df, "sample_time", "sample_value")]

    assert get_history(gauges.STAGING_UNPROCESSED) == [2, 0]
    assert (
        get_history(gauges.PROCESSED_ROWS)
        == get_history(gauges.RAW_DOCUMENTS)
        == [0, 1]
    )


def test_running_job_is_stateless_and_recovers_from_failure(
    spark, arriving, tmp_path, monkeypatch
):
    job = document_volume_stream(
        arriving("documents"), str(tmp_path / "out"), interval_seconds=0.3
    )
    fail_next_call(monkeypatch, job.table, "publish")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, seconds=120)
        for count in (1, 2):
            write_stream_file(
                tmp_path / "documents", "documents", [document(f"d{count}")]
            )
            while values(job.table.read(), "n_documents") != [count]:
                assert not future.done(), future.result()
                sleep(0.2)
        (query,) = spark.streams.active
        assert (
            not query.lastProgress.stateOperators and not query.lastProgress.eventTime
        )
        query.stop()
    future.result()
