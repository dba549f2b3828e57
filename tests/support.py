"""Test data builders and result comparison helpers."""

import json
import math
import os
import time
import uuid
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from vanehouse.schemas import INT, MEASURE_TYPES, REQUESTED_VARIABLES
from vanehouse.sources.dataset import TABLES

# Midnight before the spring DST transition in Europe/Paris, which skips an hour.
START = datetime(2026, 3, 29)


def at(hours=0.0, seconds=0.0):
    return START + timedelta(hours=hours, seconds=seconds)


def hourly(n_hours=3, **lists):
    times = [at(hour).strftime("%Y-%m-%dT%H:%M") for hour in range(n_hours)]
    readings = [float(10 + hour % 7) for hour in range(n_hours)]
    return {"time": times, **dict.fromkeys(REQUESTED_VARIABLES, readings), **lists}


def document(doc_id, city="Alder", fetched=START, n_hours=3, envelope=None, **lists):
    return {
        "doc_id": doc_id,
        "city": city,
        "latitude": 45.0,
        "longitude": 1.5,
        "doc_timestamp": fetched,
        "ingestion_timestamp": fetched,
        "execution_date": fetched and fetched.date().isoformat(),
        "dag_run_id": "run",
        "payload": {
            "timezone": "CET",
            "elevation": 12.0,
            "hourly": hourly(n_hours, **lists),
        },
        **(envelope or {}),
    }


def body(n_hours=3, **lists):
    return json.dumps(
        {"latitude": 45, "timezone": "CET", "hourly": hourly(n_hours, **lists)}
    )


def response(response_id, body_text, status=200, **columns):
    return {
        "response_id": response_id,
        "dag_run_id": "run",
        "execution_date": "2026-03-29",
        "try_number": 1,
        "city": "Alder",
        "latitude": 45.0,
        "longitude": 1.5,
        "fetched_at": at(2, response_id),
        "status_code": status,
        "body": body_text,
        **columns,
    }


def city(city_id, name, latitude="45", longitude="1.5", region="North"):
    coordinates = {"latitude": Decimal(latitude), "longitude": Decimal(longitude)}
    return {"city_id": city_id, "city_name": name, **coordinates, "region": region}


def _make_stored_row(row_id, hour, fetched, columns):
    row = {
        "id": row_id,
        "observation_time": at(hour),
        "ingestion_time": fetched,
        **dict.fromkeys(MEASURE_TYPES, 1),
        "source_doc_id": f"d{row_id}",
        "created_at": fetched + timedelta(seconds=row_id % 40),
        **columns,
    }
    for name, data_type in MEASURE_TYPES.items():
        if data_type != INT and row[name] is not None:
            row[name] = Decimal(f"{row[name]:.2f}")
    return row


def fact(row_id, city_id=1, hour=0, fetched=START, **columns):
    return _make_stored_row(row_id, hour, fetched, {"city_id": city_id, **columns})


def staged(row_id, name="Alder", hour=0, fetched=START, processed=False, **columns):
    return _make_stored_row(
        row_id, hour, fetched, {"city_name": name, "processed": processed, **columns}
    )


def arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table][1]))


def create_df(spark, table, rows):
    return spark.createDataFrame(arrow_table(table, rows), TABLES[table][1])


def write_stream_file(folder, table, rows, days_old=0):
    """Atomically write ``rows`` as one Parquet file in a streaming source directory."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    temp_path = Path(folder) / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(arrow_table(table, rows), temp_path)
    backdate(temp_path, days_old)
    temp_path.rename(temp_path.with_name(temp_path.name[1:]))


def backdate(path, days):
    """Set a file's modification time to ``days`` days ago, simulating a restore from backup."""
    os.utime(path, (time.time() - 86_400 * days,) * 2)


def corrupt_parquet_file(path):
    """Overwrite a Parquet file's data pages with invalid bytes, leaving the footer intact."""
    content = path.read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    path.write_bytes(
        content[:4]
        + b"\xff" * (len(content) - footer_size - 4)
        + content[-footer_size:]
    )
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def write_tables(folder, **rows_by_table):
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for table, (name, _) in TABLES.items():
        pq.write_table(
            arrow_table(table, rows_by_table.get(table, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        for name, _ in TABLES.values():
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


class Stopped(Exception):
    """Raised to simulate a crash."""


def fail_next_call(monkeypatch, target, method_name):
    """Make the next call to a method of ``target`` raise ``Stopped`` before any side effects."""
    original = getattr(target, method_name)

    def fail_once(*args, **kwargs):
        monkeypatch.setattr(target, method_name, original)
        raise Stopped

    monkeypatch.setattr(target, method_name, fail_once)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def capture_scan_plans(monkeypatch, source_df):
    """Return a list that collects the plans of later actions that scan ``source_df``'s files."""
    source_files = set(source_df.inputFiles())
    plans = []

    def patch_action(target_cls, name):
        original_action = getattr(target_cls, name)

        def action_spy(target, *args, **kwargs):
            df = target if target_cls is DataFrame else target._df
            if source_files.intersection(df.inputFiles()):
                plans.append(get_executed_plan(df))
            return original_action(target, *args, **kwargs)

        monkeypatch.setattr(target_cls, name, action_spy)

    for name in ("checkpoint", "collect", "count", "isEmpty"):
        patch_action(DataFrame, name)
    patch_action(DataFrameWriter, "parquet")
    return plans


def values(df, *columns):
    """Collect ``columns`` as a sorted list of tuples, or of scalars for a single column."""
    sorted_rows = sorted(map(tuple, df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows.

    Row order is ignored, and doubles are compared with a tolerance.
    """
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.schema.names, key=lambda n: actual[n].type == pa.float64()
    )
    actual_rows, expected_rows = (
        sorted(zip(*(table[name].to_pylist() for name in sort_columns)), key=_sort_key)
        for table in (actual, expected)
    )
    for row, wanted in zip(actual_rows, expected_rows, strict=True):
        assert row == wanted or all(map(_is_close, row, wanted)), (
            sort_columns,
            row,
            wanted,
        )


def _sort_key(row):
    return [(0,) if value is None else (1, value) for value in row]


def _is_close(value, wanted):
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return value == wanted
