"""Tests for the physical plan properties that keep queries efficient on large tables."""

import re

import pytest

from tests.support import get_executed_plan
from vanehouse.queries import all_queries
from vanehouse.schemas import REQUESTED_VARIABLES
from vanehouse.session import repartition_small_scan


@pytest.fixture
def plan(spark, folders, settings):
    settings("spark.sql.maxMetadataStringLength", "10000")
    return lambda name: get_executed_plan(
        all_queries()[name](spark, folders["sf0.001"])
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("hourly_records", 0),
        ("flatten_for_analysis", 0),
        ("constraint_violations", 0),
        ("document_defects", 0),
        ("wrap_envelope", 0),
        ("build_requests", 0),
        ("facts_with_city", 0),
        ("fact_rows_by_city", 1),
        ("forecast_change_history", 1),
        ("new_facts", 1),
        ("box_stats", 1),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan, name, shuffles
):
    plan_text = plan(name)
    assert len(re.findall(r"\bExchange ", plan_text)) == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_text)


@pytest.mark.parametrize(
    ("name", "lists"),
    [
        ("distinct_cities", set()),
        ("city_series", {"temperature_2m"}),
        ("metric_values", {"precipitation"}),
        ("soil_records", {"soil_temperature_0_to_7cm", "soil_moisture_0_to_7cm"}),
    ],
)
def test_unused_array_columns_are_pruned(plan, monkeypatch, name, lists):
    # Skip the intermediate materialization so the plan shows the lake scan itself.
    monkeypatch.setattr("vanehouse.operators.exploration.written", lambda df: df)
    read_schemas = " ".join(re.findall("ReadSchema: (.*)", plan(name)))
    assert {
        variable for variable in REQUESTED_VARIABLES if f"{variable}:" in read_schemas
    } == lists


def test_timestamps_are_parsed_once_per_document(plan):
    assert plan("hourly_records").count("as array<timestamp_ntz>") == 1


def test_filters_are_pushed_down(plan):
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(processed", plan("new_facts"))
    assert re.search(r"PushedFilters: .*In\(metric", plan("volume_over_time"))


def test_deduplication_and_top_n_drop_rows_before_shuffle(plan):
    assert "partial_min_by" in plan("dedupe_batch")
    assert re.search("WindowGroupLimit.*Partial", plan("daily_extreme_cities"))


def test_promotion_needs_no_broadcast_and_reuses_partitioning(plan, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan_text = plan("new_facts")
    assert "Broadcast" not in plan_text
    assert len(re.findall(r"Exchange hashpartitioning\(city_id", plan_text)) == 2


def test_only_scans_with_too_few_partitions_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_executed_plan(
        repartition_small_scan(spark.range(99, numPartitions=cores), "id")
    )
    single_partition_df = spark.range(99, numPartitions=1)
    assert (
        "Exchange"
        in get_executed_plan(repartition_small_scan(single_partition_df, "id"))
    ) == (cores > 2)
