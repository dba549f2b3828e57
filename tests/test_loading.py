"""Loads are safe to rerun, resume after failures, and account for every record."""

import re
from dataclasses import astuple
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import inline, lit

from tests.support import (
    Stopped,
    at,
    city,
    document,
    fact,
    create_df,
    capture_scan_plans,
    get_executed_plan,
    corrupt_parquet_file,
    staged,
    fail_next_call,
    values,
)
from vanehouse.operators.promotion import summarize_staged_cities, staging_outcomes
from vanehouse.operators.staging import BatchSize, build_staging_rows
from vanehouse.operators.watermarks import DEFAULT_JOB, INITIAL_WATERMARK, get_watermark
from vanehouse.plans import loading, marts, seeding, upkeep
from vanehouse.sources.lake import Lake
from vanehouse.sources.table import MissingTableError
from vanehouse.sources.warehouse import Warehouse

# Synthetic test data, including the mis-encoded city name.
DOCUMENTS = [
    document("d01"),
    document("d02", fetched=at(0, 10)),
    document("d03", temperature_2m=[0.0] * 3),
    document("d04", "BrÃ©al"),
    document("d05", "Bréal", at(24), temperature_2m=[1.005, 999.995]),
    document("d06", "Bréal", at(25), precipitation=None),
    document("d07", None, n_hours=1),
]
N_STAGED, N_QUARANTINED, N_FACTS = 14, 2, 8


@pytest.fixture
def documents(spark):
    return create_df(spark, "documents", DOCUMENTS)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def append_to_staging(warehouse, *rows):
    warehouse.staging.append(create_df(warehouse.spark, "staging", rows))


def sizes(warehouse):
    return [
        t.read().count()
        for t in (warehouse.staging, warehouse.quarantine, warehouse.facts)
    ]


def test_load_accounts_for_every_record_and_rerun_inserts_no_facts(seeded, documents):
    assert astuple(loading.load_documents(seeded, documents)) == (7, 16, 14, 2, 8, 1)
    rejected_df = seeded.quarantine.read().select("*", inline("violations"))
    assert values(
        rejected_df, "source_doc_id", "temperature_2m", "column_name", "rule_name"
    ) == [
        ("d05", 999.995, "temperature_2m", "out_of_range"),
        ("d07", 10.0, "city_name", "not_null"),
    ]
    assert values(seeded.unknown_cities.read(), "city_name", "n_rows") == [
        ("BrÃ©al", 3)
    ]
    facts_df = seeded.facts.read()
    assert values(facts_df, "source_doc_id") == ["d01"] * 3 + ["d02"] * 3 + ["d05"] * 2
    assert values(facts_df.where("city_id = 2"), "temperature_2m") == [
        None,
        Decimal("1.01"),
    ]
    assert None not in values(facts_df, "created_at")

    assert loading.load_documents(seeded, documents).facts_inserted == 0
    assert values(seeded.staging.read(), "processed") == [True] * 2 * N_STAGED
    assert len(set(values(seeded.staging.read(), "id"))) == 2 * N_STAGED


def test_rows_staged_during_promotion_remain_pending(seeded):
    append_to_staging(seeded, staged(1), staged(2, hour=1, processed=None))
    promotion = loading.insert_pending(seeded)
    append_to_staging(seeded, staged(3, hour=2))
    seeded.staging.mark_processed(promotion.seen)
    assert values(seeded.staging.read(), "id", "processed") == [
        (1, True),
        (2, None),
        (3, False),
    ]
    assert [loading.promote_staging(seeded).inserted.n_rows for _ in range(2)] == [1, 0]
    assert values(seeded.facts.read(), "id", "source_doc_id") == [(1, "d1"), (2, "d3")]


@pytest.mark.parametrize(
    ("broadcast_bytes", "moved"), [("10m", [6, 7]), ("-1", [5, 6, 7])]
)
def test_already_loaded_fetches_are_not_reshuffled(
    seeded, settings, monkeypatch, broadcast_bytes, moved
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    candidate_ids = []
    original_unstored_facts = loading.unstored_facts

    def spy_unstored_facts(warehouse, base_version, staged_cities, resolved_df):
        candidate_ids.append(values(resolved_df, "id"))
        return original_unstored_facts(
            warehouse, base_version, staged_cities, resolved_df
        )

    monkeypatch.setattr(loading, "unstored_facts", spy_unstored_facts)
    for first_id, extra_rows in ((1, []), (3, []), (5, [staged(7, "Bréal", hour=0.5)])):
        append_to_staging(
            seeded, staged(first_id), staged(first_id + 1, "Bréal"), *extra_rows
        )
        loading.promote_staging(seeded)
    assert candidate_ids == [[1, 2], [], moved]
    assert values(seeded.facts.read(), "source_doc_id") == ["d1", "d2", "d7"]


def test_promotion_scans_pending_keys_once_and_full_rows_once(seeded, monkeypatch):
    append_to_staging(seeded, staged(1), staged(2, hour=100), staged(3, "Nowhere"))
    scan_plans = capture_scan_plans(monkeypatch, seeded.staging.pending())
    assert loading.promote_staging(seeded).inserted.n_rows == 2
    assert ["temperature_2m" in plan for plan in scan_plans] == [False, True]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_promotion_handles_null_keys_and_duplicate_ids(
    spark, seeded, settings, broadcast_bytes
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    seeded.facts.append(create_df(spark, "facts", [fact(100)]))
    matched_rows = [staged(2), staged(3, hour=1), staged(3, hour=1)]
    null_time_rows = [
        staged(4, observation_time=None),
        staged(5, "Nowhere", ingestion_time=None),
    ]
    unmatched_rows = [
        staged(6, "Nowhere"),
        staged(6, "Nowhere"),
        staged(7, "Nowhere", 99, at(24)),
    ]
    append_to_staging(
        seeded, staged(1, None), *matched_rows, *null_time_rows, *unmatched_rows
    )
    promotion = loading.promote_staging(seeded)
    assert values(promotion.inserted.rows, "id", "observation_time") == [
        (103, at(1)),
        (104, None),
    ]
    assert values(promotion.unknown_cities.rows, "city_name", "n_rows") == [
        ("Nowhere", 4)
    ]
    rerun = loading.promote_staging(seeded)
    assert (rerun.inserted.n_rows, rerun.unknown_cities.n_rows) == (0, 0)


def test_promotion_skips_processed_rows_and_prunes_day_partitions(seeded):
    append_to_staging(seeded, staged(1), staged(2, fetched=at(24)))
    loading.promote_staging(seeded)
    append_to_staging(seeded, staged(3, hour=1, fetched=at(24)))
    pending_df = seeded.staging.pending()
    resolved_df = pending_df.withColumn("city_id", lit(1))
    base_version = seeded.facts.version()
    staged_cities = summarize_staged_cities(pending_df)
    input_files = loading.unstored_facts(
        seeded, base_version, staged_cities, resolved_df
    ).inputFiles()
    latest_batch_dir = seeded.staging.version().folders[-1].path
    assert all(
        latest_batch_dir in path or f"day={at(24).date()}" in path
        for path in input_files
    )


@pytest.mark.parametrize(
    ("table", "step"),
    [
        ("quarantine", "publish"),
        ("staging", "publish"),
        ("facts", "publish"),
        ("unknown_cities", "publish"),
        ("staging", "mark_processed"),
    ],
)
def test_cycle_recovers_from_any_commit_failure(
    seeded, documents, monkeypatch, table, step
):
    fail_next_call(monkeypatch, getattr(seeded, table), step)
    report = loading.run_cycle(seeded, documents, retry_seconds=0)
    assert astuple(report) == (2, 7, N_STAGED, N_QUARANTINED, N_FACTS, N_FACTS, 0)
    assert sizes(seeded) == [N_STAGED, N_QUARANTINED, N_FACTS]
    assert seeded.unknown_cities.read().count() == 1


def test_cycle_writes_nothing_when_dimension_table_is_missing(
    spark, documents, tmp_path
):
    with pytest.raises(MissingTableError):
        loading.run_cycle(Warehouse(spark, str(tmp_path)), documents, retry_seconds=0)
    assert not list(tmp_path.iterdir())


def test_cycle_writes_nothing_when_dimension_data_pages_are_corrupt(seeded, documents):
    for file in Path(seeded.cities.path).glob("*/*.parquet"):
        corrupt_parquet_file(file)
    paths_before = set(Path(seeded.path).rglob("*"))
    assert seeded.cities.read().count() == 2
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        loading.run_cycle(seeded, documents, retry_seconds=0)
    assert set(Path(seeded.path).rglob("*")) == paths_before


def test_resumed_promotion_loads_facts_for_newly_added_city(spark, seeded):
    append_to_staging(seeded, staged(1), staged(2, "Late"))
    loading.insert_pending(seeded)
    seeded.cities.append(create_df(spark, "cities", [city(3, "Late")]))
    assert loading.promote_staging(seeded).inserted.n_rows == 1
    assert values(seeded.facts.read(), "city_id") == [1, 3]
    assert len(set(values(seeded.facts.read(), "id"))) == 2


def test_staging_avoids_shuffle_and_dedup_keeps_lowest_doc_id_of_first_batch(
    spark, seeded
):
    duplicate_hours = {"time": ["2026-03-29T00:00"] * 2, "cloud_cover": [1.0, 2.0]}
    duplicates_df = create_df(
        spark, "documents", [document(name, **duplicate_hours) for name in "edcb"]
    )
    assert "Exchange" not in get_executed_plan(
        build_staging_rows(duplicates_df, BatchSize.of(duplicates_df), 0, at())
    )
    for batch_df in (
        duplicates_df,
        create_df(spark, "documents", [document("a", **duplicate_hours)]),
    ):
        loading.stage_documents(seeded, batch_df)

    tables = [table.read() for table in (seeded.staging, seeded.facts, seeded.cities)]
    predicted_df = (
        staging_outcomes(*tables).where("outcome = 'inserted'").join(tables[0], "id")
    )
    marts.build_current_forecast(seeded)
    marts.merge_pending_forecasts(seeded)
    inserted_df = loading.insert_pending(seeded).inserted.rows
    compacted_df = upkeep.compact_staging(seeded).rows
    for df in (predicted_df, seeded.current_forecast.read(), inserted_df, compacted_df):
        assert values(df, "source_doc_id", "cloud_cover") == [("b", 1)]


def test_watermark_advances_only_after_facts_are_committed(
    seeded, documents, lake, monkeypatch
):
    lake.append(documents)
    seeding.set_watermark(seeded, "hourly", at(1))
    seeding.set_watermark(seeded, "other", at(-5))
    fail_next_call(monkeypatch, seeded.facts, "publish")
    with pytest.raises(Stopped):
        loading.load_increment(seeded, lake, "hourly")
    assert get_watermark(seeded.watermarks.read(), "hourly") == at(1)

    increment = loading.load_increment(seeded, lake, "hourly", timedelta(hours=1))
    assert values(increment.documents, "doc_id") == ["d02", "d05", "d06"]
    assert increment.inserted.n_rows == 5
    watermarks = values(
        seeded.watermarks.read(), "id", "job_name", "last_processed_timestamp"
    )
    assert watermarks == [(1, "hourly", at(25)), (2, "other", at(-5))]


def test_incremental_load_scans_only_lake_partitions_with_new_documents(
    spark, lake, warehouse
):
    late = document("late", fetched=at(72), envelope={"execution_date": "2026-01-01"})
    undated = document("undated", fetched=at(72), envelope={"execution_date": None})
    lake.append(create_df(spark, "documents", [document("old"), late, undated]))
    incremental_df = lake.fetched_after(at(48), warehouse.lake_summary)
    assert values(incremental_df, "doc_id") == ["late", "undated"]
    assert re.search(
        r"PartitionFilters: \[[^]]*2026-01-01", get_executed_plan(incremental_df)
    )


def test_incremental_loads_skip_old_partitions_and_already_staged_documents(
    spark, seeded, lake
):
    daily_documents = [
        document(f"d{day}", fetched=at(24 * day + 12)) for day in range(-29, 1)
    ]
    lake.append(create_df(spark, "documents", daily_documents))
    assert loading.load_increment(seeded, lake).inserted.n_rows == 90
    for partition_dir in sorted(Path(lake.path).glob("documents/run_date=*"))[:-1]:
        corrupt_parquet_file(*partition_dir.glob("*.parquet"))
    rerun = loading.load_increment(seeded, lake)
    assert (values(rerun.documents, "doc_id"), seeded.staging.count()) == (["d0"], 90)
    lake.append(create_df(spark, "documents", [document("slow", fetched=at(11.5))]))
    assert loading.load_increment(seeded, lake).inserted.n_rows == 3
    assert seeded.staging.count() == 93


def test_compaction_preserves_processed_flags_and_next_promotion_result(seeded):
    append_to_staging(seeded, staged(1), staged(2))
    seeded.staging.mark_processed(seeded.staging.version())
    append_to_staging(
        seeded,
        staged(3, temperature_2m=None),
        staged(4),
        staged(5, processed=None),
        staged(6),
    )
    compaction = upkeep.compact_staging(seeded)
    assert (compaction.rows_kept, compaction.rows_removed) == (3, 3)
    assert values(seeded.staging.read(), "id", "processed") == [
        (1, True),
        (3, False),
        (5, None),
    ]
    assert seeded.staging.last_id() == 6
    inserted_df = loading.promote_staging(seeded).inserted.rows
    assert values(inserted_df, "source_doc_id", "temperature_2m") == [("d3", None)]


def test_backfill_recovers_rows_after_city_is_registered(spark, seeded):
    # The mis-encoded city name is synthetic test data.
    append_to_staging(
        seeded, staged(1, "Late"), staged(2, "BrÃ©al"), staged(3, "Nowhere")
    )
    assert loading.promote_staging(seeded).inserted.n_rows == 0
    locations_df = create_df(
        spark, "locations", [{"city": "Late", "latitude": 1.0, "longitude": 2.0}]
    )
    seeding.register_locations(seeded, locations_df)

    backfill = upkeep.backfill_lost_facts(seeded)
    assert values(backfill.inserted.rows, "city_id", "repaired") == [
        (2, True),
        (3, False),
    ]
    assert values(backfill.unknown_cities.rows, "city_name") == ["Nowhere"]
    assert upkeep.backfill_lost_facts(seeded).inserted.n_rows == 0


def test_current_forecast_merge_is_atomic_and_idempotent(seeded, monkeypatch):
    def read_forecast():
        return values(seeded.current_forecast.read(), "source_doc_id", "change_kind")

    append_to_staging(seeded, staged(1), staged(2, hour=48))
    loading.promote_staging(seeded)
    marts.build_current_forecast(seeded)
    append_to_staging(seeded, staged(3, fetched=at(1)), staged(4, hour=1))
    fail_next_call(monkeypatch, seeded.current_forecast, "publish")
    with pytest.raises(Stopped):
        marts.merge_pending_forecasts(seeded)
    assert read_forecast() == [("d1", "kept"), ("d2", "kept")]
    for _ in range(2):
        marts.merge_pending_forecasts(seeded)
        assert read_forecast() == [
            ("d2", "kept"),
            ("d3", "updated"),
            ("d4", "inserted"),
        ]


def test_init_warehouse_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    tables = (
        warehouse.cities,
        warehouse.staging,
        warehouse.facts,
        warehouse.watermarks,
    )
    seeding.init_warehouse(warehouse)
    versions = [table.version() for table in tables]
    seeding.init_warehouse(warehouse)
    assert [table.version() for table in tables] == versions
    assert values(warehouse.cities.read(), "city_id", "city_name") == [
        (city_id, city[0]) for city_id, city in enumerate(seeding.DEFAULT_CITIES, 1)
    ]
    watermarks = values(
        warehouse.watermarks.read(), "job_name", "last_processed_timestamp"
    )
    assert watermarks == [(DEFAULT_JOB, INITIAL_WATERMARK)]


def test_rejected_city_is_recorded_once_with_all_violations(spark, warehouse):
    entry = {"entry_id": 1, "city_name": "x" * 101, "latitude": 999.999995}
    for _ in range(2):
        assert (
            seeding.merge_cities(
                warehouse, create_df(spark, "candidates", [entry])
            ).n_rows
            == 0
        )
    violations_df = warehouse.rejected_cities.read().select(inline("violations"))
    assert values(violations_df, "column_name", "rule_name") == [
        ("city_name", "too_long"),
        ("latitude", "out_of_range"),
        ("longitude", "not_null"),
    ]
