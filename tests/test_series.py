"""Check sliced windows against plain Python across slice sizes, and test salted joins."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import get_executed_plan, values
from vanehouse.operators import joins, series
from vanehouse.operators.joins import get_broadcast_threshold, join_lookup


@pytest.fixture(scope="module")
def readings():
    """Return skewed data: two long series (one with a null key) and many short ones."""
    rng = random.Random(7)
    keys = ["hot"] * 700 + [None] * 500 + [f"k{rng.randrange(150)}" for _ in range(600)]
    times = rng.sample(range(-5000, 5000), len(keys))
    return [
        (k, t, [None, 0, 1][t // 1500 % 3], rng.randrange(9))
        for k, t in zip(keys, times)
    ]


@pytest.fixture(scope="module")
def rows(spark, readings):
    return spark.createDataFrame(
        readings, "key string, time long, state int, amount long"
    ).cache()


def iter_series(readings):
    for key in {row[0] for row in readings}:
        yield key, sorted(
            (row for row in readings if row[0] == key), key=lambda row: row[1]
        )


@pytest.mark.parametrize("slice_rows", [5, 100, 10_000])
def test_window_functions_match_brute_force(rows, readings, slice_rows):
    annotated_df = series.OrderedSeries(rows, ["key"], ["time"], slice_rows).annotate(
        rows,
        place=series.series_row_number(),
        so_far=series.running_sum(col("amount")),
        overall=series.total(col("amount")),
        before=series.previous_row("time"),
        after=series.next_row("time"),
        first=series.first_row("time"),
        last=series.last_row("time"),
    )
    expected = []
    for _, series_rows in iter_series(readings):
        times = [None, *(row[1] for row in series_rows), None]
        sums = list(itertools.accumulate(row[3] for row in series_rows))
        expected += [
            (
                times[n],
                n,
                sums[n - 1],
                sums[-1],
                times[n - 1],
                times[n + 1],
                times[1],
                times[-2],
            )
            for n in range(1, len(series_rows) + 1)
        ]
    time_columns = [f"{name}.time" for name in ("before", "after", "first", "last")]
    assert values(
        annotated_df, "time", "place", "so_far", "overall", *time_columns
    ) == sorted(expected)
    assert ("_slice" in get_executed_plan(annotated_df)) == (slice_rows < 10_000)


@pytest.mark.parametrize("slice_rows", [5, 10_000])
def test_runs_continue_across_slices(rows, readings, slice_rows):
    runs_df = series.runs(
        series.OrderedSeries(rows, ["key"], ["time"], slice_rows), rows, ["state"]
    )
    expected = []
    for key, series_rows in iter_series(readings):
        runs = [
            list(run)
            for _, run in itertools.groupby(series_rows, key=lambda row: row[2])
        ]
        for run, next_run in itertools.zip_longest(runs, runs[1:]):
            expected.append(
                (run[0][1], run[-1][1], len(run), next_run and next_run[0][1], key)
            )
    columns = "run_first", "run_last", "run_rows", "next_first", "key"
    assert values(runs_df, *columns) == sorted(expected)


def test_long_series_is_distributed_across_partitions(rows, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = series.OrderedSeries(rows, ["key"], ["time"], 10).annotate(
        rows, place=series.series_row_number()
    )
    assignments = values(numbered_df, "key", "place", spark_partition_id())
    hot_partitions = [
        partition_id for key, _, partition_id in assignments if key == "hot"
    ]
    assert max(map(hot_partitions.count, set(hot_partitions))) < 0.4 * len(
        hot_partitions
    )


def test_ids_follow_code_point_order_regardless_of_partitioning(spark):
    chars = ["a", "B", "é", "￮", "\U0001f327", " ", '"', "\\"]
    names = ["".join(word) for word in itertools.product(chars, repeat=4)]
    names_df = spark.createDataFrame(zip(names), "name string")
    for partitioned_df in (names_df.coalesce(1), names_df.repartition(5)):
        numbered_df = series.assign_ids(partitioned_df, ["name"], after=100, name="id")
        assert values(numbered_df, "id", "name") == list(enumerate(sorted(names), 101))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_above_threshold_matches_broadcast_join(spark, rows, settings, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), (None, 2), ("k3", 3)], "key string, label int"
    )
    broadcast_df = join_lookup(rows, lookup_df, ["key"], ["time"], how, null_safe=True)
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_df)
    settings("spark.sql.autoBroadcastJoinThreshold", "20")
    salted_df = join_lookup(rows, lookup_df, ["key"], ["time"], how, null_safe=True)
    assert "Broadcast" not in get_executed_plan(salted_df)
    assert salted_df.columns == broadcast_df.columns
    assert values(salted_df, *salted_df.columns) == values(
        broadcast_df, *broadcast_df.columns
    )


def test_salting_distributes_hot_key_without_splitting_most_other_keys(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    lookup_df = spark.range(1000).selectExpr("int(id) AS key")
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], ["id"])
    assignments = values(joined_df, "key", spark_partition_id())
    partitions_per_key = Counter(key for key, _ in set(assignments))
    assert len(assignments) == 30_000
    assert partitions_per_key[0] == 8
    assert list(partitions_per_key.values()).count(1) > 950


def test_hot_key_salt_count_scales_with_shuffle_partitions(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(joins, "USUAL_SALTS", 4)
    settings("spark.sql.shuffle.partitions", "96")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(96_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = joins.salted_join(
        skewed_df, spark.range(96_000).toDF("key"), ["key"], ["id"]
    )
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 96_000 and max(partition_sizes) < 3_500


@pytest.mark.parametrize(
    ("text", "size"), [("-1", -1), ("10MB", 10 << 20), ("64k", 65536)]
)
def test_broadcast_threshold_parses_size_units(spark, settings, text, size):
    settings("spark.sql.autoBroadcastJoinThreshold", text)
    assert get_broadcast_threshold(spark) == size
