"""Archiving moves only expired rows that are no longer needed, and is resumable and idempotent."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    Stopped,
    at,
    write_stream_file,
    document,
    fact,
    create_df,
    capture_scan_plans,
    get_executed_plan,
    staged,
    fail_next_call,
    values,
    write_tables,
)
from vanehouse.plans import loading
from vanehouse.plans.archive import Archive, archive_old_history
from vanehouse.schemas import DOCUMENTS
from vanehouse.sources.dataset import Dataset
from vanehouse.sources.files import build_file_stream_reader
from vanehouse.sources.lake import Lake

NEWEST = at(168)
AT_THE_EDGE = at(0)
OLD = at(0, -1)


@pytest.fixture
def stores(spark, seeded, tmp_path):
    lake = Lake(spark, str(tmp_path / "the lake"))
    fetch_times = {"old": OLD, "edge": AT_THE_EDGE, "new": NEWEST, "never": None}
    envelope = {"execution_date": "2026-03-29"}
    documents = [
        document(name, fetched=t, envelope=envelope) for name, t in fetch_times.items()
    ]
    lake.append(create_df(spark, "documents", documents).coalesce(1))
    staging_rows = [
        staged(n, hour=n, fetched=OLD, processed=p)
        for n, p in enumerate([True, False, None])
    ]
    seeded.staging.append(create_df(spark, "staging", staging_rows))
    facts = [fact(9 - hour, hour=hour, fetched=OLD) for hour in range(3)]
    facts += [fact(hour, hour=hour, fetched=AT_THE_EDGE) for hour in range(2)]
    facts += [fact(3, None, fetched=OLD), fact(4, None), fact(5, fetched=at(1))]
    seeded.facts.append(create_df(spark, "facts", facts))
    return lake, seeded, Archive(spark, str(tmp_path / "archive"))


@pytest.mark.parametrize("stopped", ["nothing", "archive", "live"])
def test_archiving_does_not_lose_or_duplicate_rows(stores, monkeypatch, stopped):
    lake, warehouse, archive = stores
    expected_documents = (
        lake.documents().drop("run_date").where("doc_id = 'old'").collect()
    )
    live_tables = [lake._remnants, warehouse.staging, warehouse.facts]
    if stopped != "nothing":
        for table in live_tables if stopped == "live" else vars(archive).values():
            fail_next_call(monkeypatch, table, "publish")
        with pytest.raises(Stopped):
            archive_old_history(*stores)
    archive_old_history(*stores)

    assert archive.documents.read().collect() == expected_documents
    assert values(lake.documents(), "doc_id") == ["edge", "never", "new"]
    assert [values(t.read(), "id") for t in (archive.staging, warehouse.staging)] == [
        [0],
        [1, 2],
    ]
    assert values(archive.facts.read(), "id") == [9]
    assert values(warehouse.facts.read(), "id") == [0, 1, 3, 4, 5, 7, 8]
    if stopped == "nothing":
        versions = [table.version() for table in live_tables]
        archive_old_history(*stores)
        assert [table.version() for table in live_tables] == versions
        assert warehouse.facts.last_id() == 9
        assert loading.promote_staging(warehouse).inserted.n_rows == 0


def test_fact_archiving_uses_single_join_with_microsecond_precision(
    spark, stores, monkeypatch
):
    _, warehouse, archive = stores
    hours = [-500_000, 63, 64, 64.5, 64 + 1e-6 / 3600, 128]
    facts = [fact(20 + n, 2, hour, OLD) for n, hour in enumerate(hours)]
    facts += [
        fact(30, 2, 64, NEWEST),
        fact(31, 2, -500_000, NEWEST),
        fact(32, 2, 7, at(-50)),
    ]
    warehouse.facts.append(create_df(spark, "facts", facts))
    plans = []
    original_replace = warehouse.facts.replace

    def spy_replace(rows, *args, **kwargs):
        plans.append(get_executed_plan(rows))
        return original_replace(rows, *args, **kwargs)

    monkeypatch.setattr(warehouse.facts, "replace", spy_replace)
    archive_old_history(*stores)
    assert values(archive.facts.read(), "id") == [9, 20, 22]
    assert values(warehouse.facts.read().where("id >= 20"), "id") == [
        21,
        23,
        24,
        25,
        30,
        31,
        32,
    ]
    assert len(plans) == 1 and "Join" not in plans[0]


def test_no_extra_table_scans_for_dates_or_last_id(spark, tmp_path, monkeypatch):
    tables = {
        "documents": [document("old", fetched=OLD), document("new", fetched=NEWEST)],
        "staging": [staged(1), staged(8, fetched=OLD, processed=True)],
        "facts": [fact(2), fact(9, fetched=OLD)],
    }
    dataset = Dataset(spark, write_tables(tmp_path, **tables))
    warehouse = dataset.working_copy("cities", "staging", "facts")
    archive = Archive(spark, str(tmp_path / "archive"))
    scan_plans = [
        capture_scan_plans(monkeypatch, dataset.read(name)) for name in tables
    ]
    archive_old_history(dataset.working_lake(), warehouse, archive)
    assert [getattr(archive, name).count() for name in tables] == [1, 1, 1]
    assert (warehouse.staging.last_id(), warehouse.facts.last_id()) == (8, 9)
    assert [len(plans) for plans in scan_plans] == [4, 4, 3]


def test_preserves_staging_rows_with_null_timestamps_or_duplicate_ids(spark, stores):
    _, warehouse, archive = stores

    def append_and_archive(*rows):
        warehouse.staging.append(create_df(spark, "staging", rows))
        archive_old_history(*stores, retention=timedelta(hours=156))

    def processed_row(row_id, ingestion_time):
        return staged(1, processed=True, id=row_id, ingestion_time=ingestion_time)

    append_and_archive(
        processed_row(5, at(12, -1e-6)),
        processed_row(6, at(12)),
        processed_row(7, None),
    )
    append_and_archive(
        processed_row(5, at(-99)),
        processed_row(5, at(-99)),
        processed_row(None, at(-99)),
    )
    assert values(archive.staging.read(), "id") == [None, 0, 5, 5, 5]
    assert values(warehouse.staging.read(), "id") == [1, 2, 6, 7]


def test_deleting_retired_lake_files_loses_no_data(spark, stores, tmp_path):
    lake, warehouse, archive = stores
    archive_old_history(*stores)
    write_stream_file(
        tmp_path / "feed", "documents", [document("late", fetched=at(-99))]
    )
    stream_df = build_file_stream_reader(spark, DOCUMENTS).parquet(
        str(tmp_path / "feed")
    )
    lake.stream_writer(stream_df, "documents").trigger(
        availableNow=True
    ).start().awaitTermination()
    archive_old_history(*stores, retention=timedelta(hours=1))
    assert len(lake.retired_files()) == 2
    for name in lake.retired_files():
        next(Path(lake.path).rglob(name)).unlink()
    assert values(archive.documents.read(), "doc_id") == ["edge", "late", "old"]
    assert values(lake.summarise(warehouse.lake_summary), "doc_id") == ["never", "new"]
    assert values(warehouse.lake_summary.read(), "n_documents") == [2]
