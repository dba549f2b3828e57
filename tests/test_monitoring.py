"""Tests for metric collection and the reports built from the lake and metric history."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests import odd_tables
from tests.support import (
    assert_tables_equal,
    at,
    document,
    fact,
    create_df,
    run_sql,
    corrupt_parquet_file,
    values,
    write_tables,
)
from vanehouse.functions.times import EPOCH
from vanehouse.operators import exploration, gauges
from vanehouse.operators.flatten import flatten_for_analysis
from vanehouse.operators.rows import create_literal_df
from vanehouse.plans.lake_report import write_lake_report
from vanehouse.plans.monitoring import collect_metrics, refresh_dashboard
from vanehouse.queries import exploration_sql, monitoring
from vanehouse.schemas import GAUGES
from vanehouse.sources.dataset import Dataset
from vanehouse.sources.lake import Lake
from vanehouse.sources.metrics import MetricStore
from vanehouse.sources.reports import read_report
from vanehouse.sources.warehouse import Warehouse


def test_failing_source_retains_gauges_and_increments_error_count(
    spark, seeded, tmp_path
):
    store = MetricStore(spark, f"{tmp_path}/metrics")
    lake = Lake(spark, f"{tmp_path}/lake")
    missing_lake = Lake(spark, f"{tmp_path}/gone")
    missing_warehouse = Warehouse(spark, f"{tmp_path}/gone")

    def collect_gauges(source_lake, source_warehouse, seconds):
        snapshot_df = collect_metrics(
            source_lake, source_warehouse, store, at(2, seconds)
        )
        return {
            (r.metric, r.city or r.source_name): r.sample_value
            for r in snapshot_df.collect()
        }

    lake.append(create_df(spark, "documents", [document("a")]))
    healthy_gauges = collect_gauges(lake, seeded, 0)
    assert healthy_gauges[gauges.PROCESSED_ROWS, None] == 0
    assert not any(metric == gauges.COLLECTION_ERRORS for metric, _ in healthy_gauges)

    seeded.facts.append(create_df(spark, "facts", [fact(1)]))
    collect_gauges(missing_lake, seeded, 15)
    outage_gauges = collect_gauges(missing_lake, missing_warehouse, 30)
    assert outage_gauges[gauges.RAW_DOCUMENTS_BY_CITY, "Alder"] == 1
    assert outage_gauges[gauges.PROCESSED_ROWS_BY_CITY, "Alder"] == 1
    assert [
        outage_gauges[gauges.COLLECTION_ERRORS, source]
        for source in ("lake", "warehouse")
    ] == [2, 1]
    assert (
        outage_gauges[gauges.LAST_COLLECTION, None]
        == (at(2, 15) - EPOCH).total_seconds()
    )
    polls = values(store.polls.read(), "poll_time", "source_name", "ok")
    assert [ok for *_, ok in polls] == [True, True, False, True, False, False]
    assert set(values(store.samples.read(), "sample_time")) == {
        at(2, s) for s in (0, 15, 30)
    }


def test_metric_collection_reads_only_changed_partitions(spark, seeded, tmp_path):
    store = MetricStore(spark, f"{tmp_path}/metrics")
    lake = Lake(spark, f"{tmp_path}/lake")

    def append_days(days):
        lake.append(
            create_df(
                spark, "documents", [document(str(n), fetched=at(24 * n)) for n in days]
            )
        )
        seeded.facts.append(
            create_df(spark, "facts", [fact(n, fetched=at(24 * n)) for n in days])
        )

    def collect_gauges():
        snapshot_df = collect_metrics(lake, seeded, store).where("city = 'Alder'")
        return values(snapshot_df, "metric", "sample_value")

    append_days(range(30))
    collect_gauges()
    for directory in (lake.path, seeded.facts.path):
        for file in Path(directory).glob("*/*=2026-04-*/*.parquet"):
            corrupt_parquet_file(file)
    append_days([-1])
    seeded.facts.replace(
        create_df(spark, "facts", []), days=[at(0).date(), at(24).date()]
    )
    assert collect_gauges() == [
        (gauges.PROCESSED_ROWS_BY_CITY, 29),
        (gauges.RAW_DOCUMENTS_BY_CITY, 31),
    ]
    assert all(values(store.polls.read(), "ok"))


def test_metrics_snapshot_raises_on_unreadable_source(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=[document("a")])
    corrupt_parquet_file(tmp_path / "raw_weather.parquet")
    with pytest.raises(OSError, match="lake"):
        monitoring.metrics_snapshot(spark, data_dir)


def test_latest_metric_values_reads_only_recent_partitions(spark, tmp_path):
    series_labels = {"exporter": "e", "metric": gauges.RAW_DOCUMENTS}
    samples = [
        {**series_labels, "sample_time": at(24 * n), "sample_value": n}
        for n in range(30)
    ]
    MetricStore(spark, f"{tmp_path}/metrics").samples.append(
        create_df(spark, "samples", samples)
    )
    latest_df = monitoring.latest_metric_values(spark, str(tmp_path))
    assert (
        values(latest_df, "sample_value") == [29] and len(latest_df.inputFiles()) == 2
    )


def test_metric_history_is_compacted_and_read_by_day(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("vanehouse.sources.table._FOLDERS_PER_MERGE", 3)
    store = MetricStore(spark, str(tmp_path))
    one_hour = timedelta(hours=1)
    assert store.samples_around(None, one_hour).isEmpty()
    timestamps = [at(hours) for hours in (0, 47.5, 48.1, 48.2, 48.3, 48.4)]
    for timestamp in timestamps:
        store.append_snapshot(
            create_literal_df(spark, GAUGES, [("up", None, 1)]), timestamp
        )
    assert sorted(
        directory.n_rows for directory in store.samples.version().folders
    ) == [1, 1, 1, 3]
    assert values(store.samples.read(), "sample_time") == timestamps
    assert values(store.samples_around(None, one_hour), "sample_time") == timestamps[1:]
    assert (
        values(store.samples_around(at(0.5), one_hour), "sample_time") == timestamps[:1]
    )


def test_dashboard_covers_requested_time_range(spark, folders, tmp_path):
    samples_df = Dataset(spark, folders["odd"]).read("samples")
    refresh_dashboard(
        samples_df, str(tmp_path), now=at(2, 10), span=timedelta(seconds=10)
    )

    def read_report_values(name, *columns):
        return values(read_report(spark, str(tmp_path), name), *columns)

    assert read_report_values("current_figures", "ratio_pct", "ratio_status") == [
        (50.0, "yellow")
    ]
    assert read_report_values("volume_over_time", "step_start", "processed_rows") == [
        (at(2), 840.0)
    ]
    by_exporter = read_report_values(
        "raw_documents_by_city", "exporter", "raw_documents"
    )
    assert by_exporter == [("cities only", 7.0), ("main", 4.0)]
    assert read_report_values("processed_rows_by_city", "city", "processed_rows") == [
        ("alder", 5.0)
    ]


def test_lake_report_contains_source_table_for_every_chart(spark, folders, tmp_path):
    write_lake_report(Dataset(spark, folders["odd"]).read("documents"), str(tmp_path))
    for name, sql in {
        "shapes": exploration_sql.TABLE_PROFILE,
        "city_ranking": exploration_sql.RANK_CITIES,
        "temperature_series": exploration_sql.CITY_SERIES,
        "precipitation_histogram": exploration_sql.METRIC_HISTOGRAM,
        "box_stats": exploration_sql.BOX_STATS,
    }.items():
        assert_tables_equal(
            read_report(spark, str(tmp_path), name).toArrow(),
            run_sql(sql, folders["odd"]),
        )


def test_city_series_supports_city_filter_and_custom_metric(spark):
    flattened_df = flatten_for_analysis(
        create_df(spark, "documents", odd_tables.DOCUMENTS)
    )
    series_df = exploration.city_series(flattened_df, "humidity", city="Sète")
    assert values(series_df, "point_number", "humidity") == [
        (1, 10.0),
        (2, 11.0),
        (3, 12.0),
    ]
