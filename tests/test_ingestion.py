"""Tests for locations, requests, fetching and lake ingestion. All API responses are synthetic."""

import io
import itertools
import json
import random
from pathlib import Path
from urllib.error import HTTPError

import numpy as np
import pytest
from pyspark.sql.functions import col, get_json_object, regexp_extract

from tests.odd_tables import DOCUMENTS
from tests.support import at, body, create_df, response, values
from vanehouse import schemas
from vanehouse.functions.json_text import is_json_object
from vanehouse.operators.requests import build_requests
from vanehouse.operators.responses import with_payload
from vanehouse.plans import cadence, ingestion
from vanehouse.sources.lake import Lake
from vanehouse.sources.locations import read_locations, write_locations
from vanehouse.sources.service import HttpService, RecordedService, fetch_forecasts


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def build_requests_for_latitudes(spark, *latitudes):
    rows = [
        {"city": f"c{n}", "latitude": lat, "longitude": 1.5}
        for n, lat in enumerate(latitudes)
    ]
    return build_requests(create_df(spark, "locations", rows))


def test_coordinates_use_shortest_decimal_notation(spark):
    rng = random.Random(3)
    latitudes = [0.0, 45.0, -0.0004, 1e-7, 1e7, 1e22, 2e23, 0.1 + 0.2, 1e-300, -1e300]
    latitudes += [round(rng.uniform(-180, 180), rng.randrange(17)) for _ in range(2000)]
    url_param = regexp_extract("url", "latitude=([^&]*)", 1)
    for lat, formatted in values(
        build_requests_for_latitudes(spark, *latitudes), "latitude", url_param
    ):
        assert formatted == np.format_float_positional(lat, trim="0")


def test_only_standard_json_objects_are_accepted(spark):
    def parses_as_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    valid_json = '{"a": [1, -2.5e3, {"b": "x\\"]}"}], "a": null, "seal": {}}'
    texts = [valid_json[:n] for n in range(len(valid_json) + 1)]
    texts += [valid_json[:n] + valid_json[n + 1 :] for n in range(len(valid_json))]
    texts += map("".join, itertools.product(["{}", ",", "]", "[", " ", "1"], repeat=3))
    texts += [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\n"}',
        '{"a": "\\x"}',
        "{a: 1}",
    ]
    texts += ['{},{"seal":"1"}]', "{} // note", "\n\t{}\r\n"]
    df = spark.createDataFrame(zip(texts), "text string")
    for text, is_valid in values(df, "text", is_json_object(col("text"))):
        assert is_valid == parses_as_object(text), text


def test_type_mismatch_nulls_only_the_invalid_value(spark):
    bad_body = body(
        4, temperature_2m=[1, "2", "NaN", [3]], precipitation={"a": [1]}, cloud_cover=""
    )
    payload = (
        with_payload(create_df(spark, "responses", [response(1, bad_body)]))
        .first()
        .payload
    )
    assert payload.hourly.temperature_2m == [1.0, None, None, None]
    assert (payload.hourly.precipitation, payload.hourly.cloud_cover) == (None, None)
    assert payload.hourly.wind_speed_10m == [10.0, 11.0, 12.0, 13.0]
    assert (payload.timezone, payload.hourly.time[2]) == ("CET", "2026-03-29T02:00")


def test_ingestion_preserves_unknown_keys_and_logs_failures(spark, lake):
    responses = [
        response(1, body(haze=[1, 2, 3])),
        response(2, "<html>", execution_date="2026-03-30"),
        response(3, None, None, dag_run_id="lost"),
    ]
    ingestion.ingest_responses(create_df(spark, "responses", responses), lake)
    assert values(lake.documents(), get_json_object("body", "$.hourly.haze")) == [
        "[1,2,3]"
    ]
    assert (Path(lake.path) / "documents" / "run_date=2026-03-29").is_dir()
    assert values(lake.failures(), "response_id", "error_kind") == [
        (2, "json"),
        (3, "no_answer"),
    ]
    run_stats = values(
        lake.runs(), "dag_run_id", "success_count", "error_count", "try_failed"
    )
    assert run_stats == [("lost", 0, 1, True), ("run", 1, 1, False)]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_lake_round_trip_preserves_documents(spark, tmp_path, file_format):
    documents_df = create_df(spark, "documents", DOCUMENTS)
    lake = Lake(spark, str(tmp_path), file_format)
    lake.append(documents_df)
    stored_df = lake.documents(schemas.DOCUMENTS).drop("run_date")
    assert (
        stored_df.orderBy("doc_id").collect()
        == documents_df.orderBy("doc_id").collect()
    )
    inferred_row = lake.documents(schema=None).where("doc_id = 'a01'").first()
    assert inferred_row.payload.hourly.cloud_cover == [10.0, 11.0, 12.0]


def test_fetch_deduplicates_requests_and_returns_failures_as_rows(spark, tmp_path):
    log_path = tmp_path / "requests.log"
    valid_body = body()

    def fake_open_url(url, timeout):
        latitude = url.split("latitude=")[1][0]
        with log_path.open("a") as file:
            file.write(f"{latitude}:{timeout} ")
        if latitude == "2":
            raise HTTPError(url, 429, "slow down", {}, None)
        if latitude in "35":
            raise TimeoutError if latitude == "3" else ValueError
        http_response = io.BytesIO(
            valid_body.encode() if latitude == "1" else b"\xff<html>"
        )
        http_response.status = 200
        return http_response

    service = HttpService(tasks=2, open_url=fake_open_url)
    responses_df = fetch_forecasts(
        build_requests_for_latitudes(spark, 1.0, 1.0, 2.0, 3.0, 4.0, 5.0), service
    )
    assert responses_df.count() == 6
    assert values(responses_df, "city", "status_code", "error_kind", "body") == [
        ("c0", 200, None, valid_body),
        ("c1", 200, None, valid_body),
        ("c2", 429, "http", None),
        ("c3", None, "no_answer", None),
        ("c4", 200, "json", None),
        ("c5", None, "no_answer", None),
    ]
    assert sorted(log_path.read_text().split()) == [
        "1:30",
        "2:30",
        "3:30",
        "4:30",
        "5:30",
    ]


@pytest.mark.parametrize(
    ("statuses", "tries", "failed"),
    [
        ([200], [(1, False)], False),
        ([503, 200], [(1, True), (2, False)], False),
        ([503, None], [(1, True), (2, True)], True),
    ],
)
def test_poll_retries_once_when_all_requests_fail(spark, lake, statuses, tries, failed):
    status_iter = iter(statuses)

    class FlakyService:
        def answer(self, requests):
            responses_df = create_df(
                spark, "responses", [response(1, body(), next(status_iter))]
            )
            return RecordedService(responses_df).answer(requests)

    requests_df = build_requests_for_latitudes(spark, 45.0, 9.0)
    result = ingestion.poll_once(
        requests_df, FlakyService(), lake, at(), retry_seconds=0
    )
    assert (values(result.tallies, "try_number", "try_failed"), result.failed) == (
        tries,
        failed,
    )
    assert lake.documents().count() == (0 if failed else 1)


def test_service_check_profiles_every_location(spark):
    service = RecordedService(create_df(spark, "responses", [response(1, body(5))]))
    report_df = ingestion.check_service(
        build_requests_for_latitudes(spark, 45.0, 9.0), service
    )
    actual = values(report_df, "city", "reachable", "n_timestamps")
    assert actual == [("c0", True, 5), ("c1", False, None)]


def test_missed_ticks_are_skipped(monkeypatch):
    class FakeClock:
        now = 100.0

        def monotonic(self):
            return self.now

        def sleep(self, seconds):
            self.now += seconds

    clock, start_times = FakeClock(), []
    monkeypatch.setattr(cadence, "time", clock)
    for _, duration in zip(cadence.ticks(10, count=4), [3, 25, 1, 1], strict=True):
        start_times.append(clock.now)
        clock.sleep(duration)
    assert start_times == [100, 110, 140, 150]
