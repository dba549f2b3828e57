"""Boundary tests for each query rule, with hand-calculated expected results."""

from decimal import Decimal

import pytest

from tests.support import (
    at,
    city,
    document,
    fact,
    response,
    staged,
    values,
    write_tables,
)
from vanehouse.operators import gauges
from vanehouse.queries import all_queries

DAY, NEXT_DAY = at(0).date(), at(24).date()
CITIES = [city(1, "Alder"), city(2, "Bréal"), city(3, "Cove", region=None)]


@pytest.fixture
def result(spark, tmp_path):
    """Provide a helper that runs a query on the given rows and returns selected columns, sorted."""

    def run_query(name, columns, **tables):
        data_dir = write_tables(tmp_path, cities=CITIES, **tables)
        return values(all_queries()[name](spark, data_dir), *columns.split())

    return run_query


def test_as_of_includes_version_fetched_exactly_at_cutoff(result):
    fetch_times = [at(-72), at(-72, 1), at(-24), at(-24, 1), at(0)]
    facts = [
        fact(n, fetched=ts, cloud_cover=n or None) for n, ts in enumerate(fetch_times)
    ]
    assert result(
        "forecast_as_of", "hours_back as_of n_versions cloud_cover", facts=facts
    ) == [
        (24, at(-24), 3, 2),
        (72, at(-72), 1, None),
    ]


def test_drift_buckets_age_by_whole_days_and_skips_nulls(result):
    versions = [
        (at(0), 10),
        (at(-24, 1), 13),
        (at(-24), 9),
        (at(-47), 17),
        (at(-48), None),
    ]
    facts = [
        fact(n, fetched=ts, cloud_cover=cover) for n, (ts, cover) in enumerate(versions)
    ]
    columns = "measure_name age_days n_pairs bias mean_abs_error rms_error"
    actual = [
        row[1:]
        for row in result("forecast_drift", columns, facts=facts)
        if "cloud" in row[0]
    ]
    assert actual == [(0, 1, 3.0, 3.0, 3.0), (1, 2, 3.0, 4.0, 5.0)]


def test_rollup_averages_hourly_rows_and_separates_null_region_from_total(result):
    readings = [(1, 0, 10), (2, 23, 20), (1, 24, 60), (3, 0, None)]
    facts = [
        fact(n, *city_hour, temperature_2m=t)
        for n, (*city_hour, t) in enumerate(readings)
    ]
    facts.append(fact(9, 3, fetched=at(-1), temperature_2m=99))
    columns = "grain region forecast_date n_cities n_hours mean_temperature"
    assert result("region_daily_rollup", columns, facts=facts) == [
        ("day", None, DAY, 1, 1, None),
        ("day", "North", DAY, 2, 2, 15.0),
        ("day", "North", NEXT_DAY, 1, 1, 60.0),
        ("region", None, None, 1, 1, None),
        ("region", "North", None, 2, 3, 30.0),
        ("total", None, None, 3, 4, 30.0),
    ]


def test_rolling_window_includes_23_hours_back_but_not_24(result):
    facts = [
        fact(n, hour=hour, precipitation=2**n) for n, hour in enumerate([0, 23, 24, 48])
    ]
    assert result(
        "rolling_city_weather", "observation_time precipitation_sum", facts=facts
    ) == [
        (at(0), 1),
        (at(23), 3),
        (at(24), 6),
        (at(48), 8),
    ]


def test_interpolates_12_hour_gap_but_not_13_hour_gap(result):
    readings = {0: 0, 5: None, 12: 24, 25: 7}
    facts = [
        fact(hour, hour=hour, temperature_2m=value) for hour, value in readings.items()
    ]
    filled_rows = [(at(hour), 2.0 * hour, 0 < hour < 12) for hour in range(13)]
    actual = result(
        "fill_hourly_gaps", "observation_time temperature interpolated", facts=facts
    )
    assert actual == [*filled_rows, (at(25), 7.0, False)]


def test_trend_requires_two_non_null_readings_and_starts_at_the_first(result):
    readings = {-24: None, 0: 1, 24: 2, 48: 9}
    facts = [
        fact(hour, hour=hour, temperature_2m=value) for hour, value in readings.items()
    ]
    columns = "city_id n_hours slope_per_day start_temperature mean_temperature"
    (trend,) = result("temperature_trends", columns, facts=[*facts, fact(1, 2)])
    assert trend == pytest.approx((1, 3, 4, 0, 4))


def test_status_changes_at_50_and_80_percent_and_at_1_and_5_errors(result):
    series = {
        gauges.RAW_DOCUMENTS: [5] * 5 + [0],
        gauges.PROCESSED_ROWS: [419, 420, 671, 672, float("nan"), 1],
        gauges.COLLECTION_ERRORS: [0, 1, 4, 5, None, 0],
    }
    samples = [
        {
            "sample_time": at(hour),
            "exporter": "e",
            "metric": metric,
            "sample_value": value,
        }
        for metric, readings in series.items()
        for hour, value in enumerate(readings)
    ]
    assert result(
        "threshold_status", "panel sample_time colour", samples=samples * 2
    ) == [
        *(
            ("errors", at(h), c)
            for h, c in [(0, "green"), (1, "yellow"), (3, "red"), (5, "green")]
        ),
        *(("ratio", at(h), c) for h, c in [(0, "red"), (1, "yellow"), (3, "green")]),
    ]


def test_processing_ratio_is_yellow_from_50_and_green_from_80_percent(result):
    names = ("Alder", "Bréal", "Cove", "alder")
    documents = [document(f"{name}{n}", name) for name in names for n in range(5)]
    fact_counts = {1: 420, 2: 671, 3: 672}
    facts = [
        fact(1000 * c + hour, c, hour)
        for c, n in fact_counts.items()
        for hour in range(n)
    ]
    columns = "city fact_rows ratio_status"
    assert result("processing_ratio", columns, documents=documents, facts=facts) == [
        (None, 1763, "yellow"),
        ("Alder", 420, "yellow"),
        ("Bréal", 671, "yellow"),
        ("Cove", 672, "green"),
        ("alder", 0, "red"),
    ]


def test_outage_ends_only_on_successful_poll(result):
    outcomes = {0: False, 1: None, 90: False, 91: True, 92: False}
    source = {"exporter": "e", "source_name": "lake"}
    polls = [
        {**source, "poll_time": at(hour), "ok": ok} for hour, ok in outcomes.items()
    ]
    columns = "first_failure last_failure failed_polls recovered_at"
    assert result("collection_outages", columns, polls=polls * 2) == [
        (at(0), at(90), 2, at(91)),
        (at(92), at(92), 1, None),
    ]


def test_reconciliation_assigns_load_state_to_each_fetch(result):
    documents = [document(f"d{n}", fetched=at(n % 3), n_hours=2) for n in range(4)]
    fact_keys = [(0, 0), (0, 1), (0, 2), (1, 1), (3, 0)]
    facts = [
        fact(n, hour=hour, fetched=at(fetch))
        for n, (fetch, hour) in enumerate(fact_keys)
    ]
    columns = (
        "ingestion_time lake_hours fact_hours missing_hours extra_hours load_state"
    )
    assert result(
        "reconcile_lake_warehouse", columns, documents=documents, facts=facts
    ) == [
        (at(0), 2, 3, 0, 1, "complete"),
        (at(1), 2, 1, 1, 0, "incomplete"),
        (at(2), 2, 0, 2, 0, "not_loaded"),
        (at(3), 0, 1, 0, 1, "not_in_lake"),
    ]


def test_each_staging_row_gets_first_matching_outcome(result):
    staging = [
        staged(1, processed=True),
        staged(2, "x", processed=None),
        staged(3, "alder"),
    ]
    staging += [staged(4), staged(5), staged(6, hour=1), staged(7, hour=1)]
    tables = {"staging": staging, "facts": [fact(9, hour=1)]}
    assert result(
        "staging_outcomes", "id city_id outcome processed_after", **tables
    ) == [
        (1, 1, "not_pending", True),
        (2, None, "not_pending", None),
        (3, None, "unknown_city", True),
        (4, 1, "inserted", True),
        (5, 1, "duplicate", True),
        (6, 1, "already_stored", True),
        (7, 1, "already_stored", True),
    ]


def test_conflict_detection_is_null_safe_and_exact_to_two_decimals(result):
    staging = [staged(1, cloud_cover=None), staged(2, temperature_2m=1.01)]
    staging.append(staged(3, processed=True))
    tables = {"staging": staging, "facts": [fact(9, cloud_cover=None)]}
    columns = "staging_id measure_name fact_id stored_value staged_value"
    assert result("discarded_conflicts", columns, **tables) == [
        (2, "cloud_cover", 9, None, 1),
        (2, "temperature_2m", 9, 1, Decimal("1.01")),
    ]


def test_fact_is_late_only_when_latency_exceeds_20_seconds(result):
    created_times = [at(0, -1), at(0, 19), at(0, 20), at(0, 20.5), None]
    facts = [fact(n, hour=n, created_at=ts) for n, ts in enumerate(created_times)]
    columns = "fact_rows untimed_rows late_rows median_seconds p95_seconds max_seconds"
    (daily_stats,) = result("load_latency", columns, facts=facts)
    assert daily_stats == pytest.approx((5, 1, 1, 19.5, 20.425, 20.5))


def test_missed_poll_is_counted_for_20_second_gap_but_not_19(result):
    fetches = [
        ("Alder", 0),
        ("Alder", 19),
        ("Alder", 19),
        (None, 0),
        (None, 20),
        ("Cove", 30.5),
    ]
    documents = [
        document(f"d{n}", name, at(0, s)) for n, (name, s) in enumerate(fetches)
    ]
    columns = "city n_fetches age_seconds longest_gap_seconds missed_polls"
    assert result("ingestion_freshness", columns, documents=documents) == [
        (None, 2, 10.5, 20.0, 1),
        ("Alder", 2, 11.5, 19.0, 0),
        ("Cove", 1, 0.0, None, 0),
    ]


def test_unanswered_requests_are_counted_but_excluded_from_latency(result):
    timings = [(200, 100), (503, 300), (None, 30_000), (200, None)]
    responses = [
        response(n, "", status, elapsed_ms=ms) for n, (status, ms) in enumerate(timings)
    ]
    responses.append(response(3600, "", None))
    columns = "hour_start n_requests unanswered median_ms p95_ms max_ms"
    assert result("service_latency", columns, responses=responses) == [
        (at(2), 4, 1, 200.0, 290.0, 300.0),
        (at(3), 1, 1, None, None, None),
    ]


def test_location_is_flagged_as_moved_only_beyond_stored_precision(result):
    latitudes = [
        ("Alder", 45.000004),
        ("Bréal", 45.000005),
        ("a", 1),
        ("a", 2),
        ("b", 2),
    ]
    latitudes += [("c", 3)] * 2
    locations = [
        {"city": name, "latitude": lat, "longitude": 1.5} for name, lat in latitudes
    ]
    assert result("location_conflicts", "city conflict", locations=locations) == [
        ("Bréal", "moved_from_dimension"),
        *[("a", "name_at_several_places")] * 2,
        ("a", "place_with_several_names"),
        ("b", "place_with_several_names"),
        ("c", "listed_twice"),
    ]


def test_plausible_range_bounds_are_inclusive(result):
    readings = [(60, 100), (60.01, 0), (-90, 101), (-90.01, None)]
    facts = [
        fact(n, hour=n, temperature_2m=temperature, cloud_cover=cover, pressure_msl=860)
        for n, (temperature, cover) in enumerate(readings)
    ]
    assert result("implausible_readings", "id measure_name reading", facts=facts) == [
        (1, "temperature_2m", 60.01),
        (2, "cloud_cover", 101.0),
        (3, "temperature_2m", -90.01),
    ]
