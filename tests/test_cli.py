"""End-to-end tests of the deployment lifecycle through the CLI."""

import json
import re
from types import SimpleNamespace

import pytest

from tests.support import (
    at,
    body,
    write_stream_file,
    document,
    create_df,
    response,
    staged,
    fail_next_call,
    values,
)
from vanehouse.cli import main
from vanehouse.plans.loading import load_runs
from vanehouse.sources.lake import Lake
from vanehouse.sources.reports import read_report


def test_end_to_end_from_init_to_reports(spark, tmp_path, capsys):
    lake, warehouse, metrics = (
        tmp_path / name for name in ("lake", "warehouse", "metrics")
    )
    responses_dir = tmp_path / "answers"
    locations_file = tmp_path / "locations.json"

    def run(*args):
        main([str(arg) for arg in args])
        output = capsys.readouterr().out
        return json.loads(output) if output.startswith("{") else output

    responses = [
        response(1, body(168), city="Albi"),
        response(2, body(168)),
        response(3, "", 503),
    ]
    write_stream_file(responses_dir, "responses", responses)
    locations_file.write_text('[{"city": "Alder", "latitude": 45, "longitude": 1.5}]')

    assert run("init", warehouse) == {"n_cities": 6}
    assert run("ingest", responses_dir, lake) == {
        "successes": 2,
        "errors": 1,
        "failed_tries": 0,
    }
    load_result = run("load-increment", lake, warehouse)
    assert load_result == {"facts_inserted": 168, "new_mark": at(2, 2).isoformat()}
    assert run("register", locations_file, warehouse) == {"cities_added": 1}
    assert run("backfill", warehouse) == {"facts_inserted": 168, "unknown_cities": 0}
    assert run("cycle", lake, warehouse, "--runs", 1)["total_fact"] == 336
    assert run("compact", warehouse) == {"rows_kept": 336, "rows_removed": 336}
    assert run("build-marts", warehouse) == {"city_days": 14}

    run("collect-metrics", lake, warehouse, metrics, "--runs", 1)
    assert "green" in run("dashboard", metrics, tmp_path / "reports")
    run("query", "fact_rows_by_city", tmp_path, "--output", tmp_path / "volumes")
    volumes_df = spark.read.parquet(str(tmp_path / "volumes"))
    assert values(volumes_df, "city_name", "fact_rows") == [
        ("Albi", 168),
        ("Alder", 168),
    ]
    assert "336" in run("query", "load_report", tmp_path)
    assert re.search(r"hourly_rows +\|336", run("explore", lake, tmp_path / "reports"))
    archived = run(
        "archive-history", lake, warehouse, tmp_path / "cold", "--retention-hours", 0
    )
    assert archived == {
        "archived_documents": 1,
        "archived_staging": 168,
        "archived_facts": 0,
    }
    run("stream-metrics", lake, warehouse, metrics, "--catch-up")
    assert "weather_raw_docum" in run("query", "latest_metric_values", tmp_path)


def test_builds_current_forecast_from_responses(spark, seeded, tmp_path, capsys):
    write_stream_file(tmp_path / "answers", "responses", [response(1, body(24))])
    main(["ingest-and-load", f"{tmp_path}/answers", f"{tmp_path}/lake", seeded.path])
    assert "Alder" in capsys.readouterr().out
    main(["build-marts", seeded.path])
    seeded.staging.append(create_df(spark, "staging", [staged(100, fetched=at(5))]))
    main(["merge-pending", seeded.path])
    assert values(seeded.current_forecast.read(), "change_kind") == ["kept"] * 23 + [
        "updated"
    ]


def test_streaming_commands_write_output_tables(spark, seeded, tmp_path):
    Lake(spark, f"{tmp_path}/lake").append(
        create_df(spark, "documents", [document("a")])
    )
    poll = {"poll_time": at(), "exporter": "e", "source_name": "lake", "ok": False}
    write_stream_file(tmp_path / "polls", "polls", [poll])
    write_stream_file(tmp_path / "staged", "staging", [staged(1)])
    for command, sources, column in [
        ("stream-volume", [f"{tmp_path}/lake"], "n_documents"),
        ("stream-errors", [f"{tmp_path}/polls"], "errors_total"),
        ("stream-forecast", [f"{tmp_path}/staged", seeded.path], "city_id"),
    ]:
        main([command, *sources, f"{tmp_path}/{command}", "--catch-up"])
        assert values(read_report(spark, f"{tmp_path}/{command}", "table"), column) == [
            1
        ]


def test_unknown_query_error_lists_available_queries(spark, tmp_path):
    with pytest.raises(SystemExit, match="wind_rose"):
        main(["query", "nothing", str(tmp_path)])


@pytest.fixture
def unreachable(tmp_path, monkeypatch):
    """Return CLI arguments for 25 locations and an invalid URL that no HTTP client can open."""
    monkeypatch.setattr(
        "vanehouse.plans.ingestion.time", SimpleNamespace(sleep=lambda _: None)
    )
    locations = [{"city": f"c{n}", "latitude": n, "longitude": 1} for n in range(25)]
    (tmp_path / "locations.json").write_text(json.dumps(locations))
    return [str(tmp_path / "locations.json"), "nowhere"]


def test_poll_fails_when_all_requests_fail(spark, unreachable, tmp_path):
    with pytest.raises(SystemExit, match="failed runs: 1"):
        main(["poll", *unreachable, str(tmp_path / "lake"), "--runs", "1"])
    assert Lake(spark, str(tmp_path / "lake")).failures().count() == 50


def test_service_check_reports_every_location(spark, unreachable, tmp_path, capsys):
    with pytest.raises(SystemExit, match="no usable answer"):
        main(["check-service", *unreachable, "--reports", str(tmp_path)])
    assert capsys.readouterr().out.count('"reachable": false') == 25
    assert read_report(spark, str(tmp_path), "service_check").count() == 25


def test_recurring_load_continues_after_failed_run(
    spark, seeded, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.append(create_df(spark, "documents", [document("a")]))
    fail_next_call(monkeypatch, Lake, "documents")
    with pytest.raises(SystemExit, match="failed runs: 1"):
        main(["cycle", lake.path, seeded.path, "--runs", "2", "--interval", "0.01"])
    runs = values(load_runs(lake).read(), "ok", "error_kind", "facts_inserted")
    assert runs == [(False, "Stopped", None), (True, None, 3)]
