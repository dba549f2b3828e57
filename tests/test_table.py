"""Check that table writes are atomic and never modify existing files."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, struct, when

from tests.support import (
    Stopped,
    arrow_table,
    at,
    fact,
    create_df,
    capture_scan_plans,
    corrupt_parquet_file,
    staged,
    fail_next_call,
    values,
)
from vanehouse.sources.reports import publish_report, read_report
from vanehouse.sources.table import (
    ConcurrentWriteError,
    DataDirectory,
    MissingTableError,
    Table,
)
from vanehouse.sources.warehouse import Warehouse

DAYS = [at(24 * n).date() for n in range(3)]


def create_daily_facts_df(spark, **ids_by_day):
    fetch_time_by_id = {
        n: at(24 * int(day[-1])) for day, ids in ids_by_day.items() for n in ids
    }
    rows = [
        fact(n, hour=n, fetched=fetch_time)
        for n, fetch_time in fetch_time_by_id.items()
    ]
    return create_df(spark, "facts", rows)


def test_missing_table_raises_and_new_table_is_empty(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).facts
    with pytest.raises(MissingTableError):
        table.read()
    table.create()
    assert table.read().schema == table.schema
    assert (table.read().count(), table.last_id()) == (0, 0)


def test_reads_prune_partitions_by_day(spark, warehouse):
    warehouse.facts.append(create_daily_facts_df(spark, day0=[1], day1=[2], day2=[3]))
    for df in (
        warehouse.facts.read(days=DAYS[1:]),
        warehouse.facts.read_between(DAYS[1]),
    ):
        assert values(df, "id") == [2, 3]
        assert not any(f"day={DAYS[0]}" in path for path in df.inputFiles())


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, warehouse):
    table = warehouse.facts
    table.append(create_daily_facts_df(spark, day0=[1], day1=[2, 9]))
    original_files = table.read(days=DAYS[:1]).inputFiles()
    table.replace(create_daily_facts_df(spark, day1=[4]), days=[DAYS[1]])
    assert values(table.read(), "id") == [1, 4]
    assert table.read(days=DAYS[:1]).inputFiles() == original_files
    assert table.last_id() == 9
    with pytest.raises(ValueError, match="outside"):
        table.replace(create_daily_facts_df(spark, day0=[5]), days=[DAYS[1]])
    assert values(table.read(), "id") == [1, 4]


@pytest.mark.parametrize(
    ("name", "row", "sizes"), [("facts", fact, [200, 100]), ("staging", staged, [300])]
)
def test_batch_stats_use_only_parquet_footers(
    spark, warehouse, monkeypatch, name, row, sizes
):
    table = getattr(warehouse, name)
    original_conf = spark.conf.getAll
    original_write = DataFrameWriter.parquet

    def write_and_corrupt_data(writer, path):
        original_write(writer, path)
        for file in Path(path).rglob("*.parquet"):
            corrupt_parquet_file(file)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_corrupt_data)
    table.append(
        create_df(
            spark, name, [row(n, fetched=at(24 * (n // 200))) for n in range(300)]
        )
    )
    assert [directory.n_rows for directory in table.version().folders] == sizes
    assert table.last_id() == 299
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("ids", "last_id"),
    [([], None), ([None, None], None), ([7, None, 7], 7), ([-3, -2], -2)],
)
def test_batch_row_count_includes_null_and_duplicate_ids(
    spark, warehouse, ids, last_id
):
    for name, row in (("facts", fact(1)), ("staging", staged(1))):
        batch = getattr(warehouse, name).append(
            create_df(spark, name, [row | {"id": n} for n in ids])
        )
        assert (batch.n_rows, batch.last_id) == (len(ids), last_id)


def test_last_id_is_found_when_id_follows_nested_column(spark, tmp_path):
    df = spark.range(3).select(
        struct(col("id") + 10, col("id") + 20).alias("pair"), "id"
    )
    table = Table(spark, str(tmp_path), df.schema, id_column="id", optional=True)
    assert table.append(df).last_id == 2


def test_external_files_are_scanned_once_for_counts_and_last_id(
    spark, tmp_path, monkeypatch
):
    export = arrow_table("facts", [fact(n) for n in range(100)])
    pq.write_table(
        export.select(export.column_names[::-1]), tmp_path / "export.parquet"
    )
    table = Warehouse(spark, str(tmp_path)).facts
    table.create(borrowed=[DataDirectory(str(tmp_path / "export.parquet"))])
    scan_plans = capture_scan_plans(monkeypatch, table.read())
    assert (table.count(), table.last_id()) == (100, 99)
    table.append(create_daily_facts_df(spark, day0=[5]))
    assert (table.count(), table.last_id()) == (101, 99)
    assert len(scan_plans) == 1


def test_failed_write_is_not_visible_to_readers(spark, warehouse):
    warehouse.facts.append(create_daily_facts_df(spark, day0=[1]))
    failing_expr = when(col("id") == 3, raise_error("stopped")).otherwise(1)
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.facts.replace(
            create_daily_facts_df(spark, day0=[2, 3]).withColumn(
                "cloud_cover", failing_expr
            )
        )
    assert values(warehouse.facts.read(), "id") == [1]


def test_write_on_stale_version_raises_and_leaves_files_uncommitted(spark, warehouse):
    base_version = warehouse.facts.version()
    warehouse.facts.append(create_daily_facts_df(spark, day0=[1]), base_version)
    with pytest.raises(ConcurrentWriteError):
        warehouse.facts.append(create_daily_facts_df(spark, day1=[1]), base_version)
    assert list(Path(warehouse.facts.path).glob(f"*/day={DAYS[1]}/*.parquet"))
    assert warehouse.facts.read().count() == 1


def test_named_batch_append_is_idempotent(spark, warehouse):
    for _ in range(2):
        assert (
            warehouse.facts.append(
                create_daily_facts_df(spark, day0=[1], day1=[2]), name="run"
            ).n_rows
            == 2
        )
    assert values(warehouse.facts.read(), "id") == [1, 2]


def test_batch_name_survives_compaction_and_is_reusable_after_failure(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), spark.range(0).schema, optional=True)

    def append_batch(batch_id):
        return table.append(
            spark.range(batch_id, batch_id + 1, 1, 1), name=f"run/{batch_id}"
        ).n_rows

    fail_next_call(monkeypatch, table, "publish")
    with pytest.raises(Stopped):
        append_batch(3)
    assert [append_batch(batch_id) for batch_id in [*range(41), 0, 3, 15]] == [1] * 44
    assert len(table.version().folders) < 16 and values(table.read(), "id") == list(
        range(41)
    )


def test_resolves_latest_version_after_many_commits(warehouse):
    for step in range(20):
        base_version = warehouse.cities.version()
        assert (base_version.number, base_version.marks.get("step", -1)) == (
            step + 1,
            step - 1,
        )
        warehouse.cities.publish(base_version, [], {"step": step})


def test_compaction_merges_only_fragmented_partitions(spark, warehouse):
    table = warehouse.facts
    first_batch = table.append(create_daily_facts_df(spark, day0=[1], day1=[2]))
    table.append(create_daily_facts_df(spark, day1=[3]))
    table.compact()
    directories = table.version().folders
    assert len(directories) == 2 and first_batch.folders[0] in directories
    assert values(table.read(), "id") == [1, 2, 3]


def test_frequent_appends_auto_compact_and_preserve_processed_flags(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("vanehouse.sources.table._FOLDERS_PER_MERGE", 3)
    table = warehouse.staging
    for row_id in range(14):
        table.append(
            create_df(
                spark, "staging", [staged(row_id, processed=False if row_id else None)]
            )
        )
        if row_id < 9:
            table.mark_processed(table.version())
    assert [directory.n_rows for directory in table.version().folders] == [
        9,
        1,
        1,
        1,
        1,
        1,
    ]
    expected_flags = [None] + [True] * 8 + [False] * 5
    assert values(table.read(), "id", "processed") == list(enumerate(expected_flags))


def test_table_copy_preserves_processed_flags_and_is_independent(
    spark, warehouse, tmp_path
):
    warehouse.staging.append(create_df(spark, "staging", [staged(1)]))
    warehouse.staging.mark_processed(warehouse.staging.version())
    warehouse.staging.append(create_df(spark, "staging", [staged(2)]))
    copy = Warehouse(spark, str(tmp_path / "copy")).staging
    copy.create_as_copy_of(warehouse.staging)
    assert values(copy.read(), "id", "processed") == [(1, True), (2, False)]
    copy.mark_processed(copy.version())
    assert (
        values(copy.pending(), "id"),
        values(warehouse.staging.pending(), "id"),
    ) == ([], [2])


def test_warehouse_is_relocatable_by_copying_files(spark, warehouse, tmp_path):
    warehouse.facts.append(create_daily_facts_df(spark, day0=[1]))
    df = Warehouse(
        spark, shutil.copytree(warehouse.path, str(tmp_path / "backup"))
    ).facts.read()
    assert values(df, "id") == [1]
    assert all("/backup/" in path for path in df.inputFiles())


def test_read_report_returns_latest_version(spark, tmp_path):
    publish_report(spark.range(3), str(tmp_path), "numbers")
    publish_report(spark.range(2).toDF("n"), str(tmp_path), "numbers")
    assert values(read_report(spark, str(tmp_path), "numbers"), "n") == [0, 1]
    with pytest.raises(MissingTableError):
        read_report(spark, str(tmp_path), "other")
