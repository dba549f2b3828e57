"""Validate exact statistics against NumPy and approximations against their error bounds."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import run_sql, values
from vanehouse.operators import clipping, distributions, series
from vanehouse.queries import exploration, monitoring
from vanehouse.queries.monitoring_sql import EXACT_DISTINCT_KEYS
from vanehouse.queries.records_sql import FLATTEN_FOR_ANALYSIS

RNG = np.random.default_rng(11)
GROUPS = {
    None: np.round(RNG.standard_cauchy(3000), 2),
    "steps": np.concatenate([np.zeros(40), 2.0 ** np.arange(6)]),
    "offset": 1e6 + RNG.normal(size=500),
    "lopsided": np.array([0.0, 0.0, 0.0, 100.0]),
    "constant": np.full(7, 0.1),
    "single": np.array([5.0]),
}


def approx_values(numbers):
    return [
        None if number is None else pytest.approx(number, rel=1e-9)
        for number in numbers
    ]


def compute_value_counts(spark, groups):
    rows = [(key, float(value)) for key, data in groups.items() for value in data]
    df = spark.createDataFrame(rows, "key string, value double")
    return distributions.value_counts(df, ["key"])


@pytest.fixture(scope="module")
def counts(spark):
    return compute_value_counts(
        spark, {key: data.tolist() for key, data in GROUPS.items()}
    )


@pytest.mark.parametrize("slice_rows", [20, series.MIN_SLICE_ROWS])
def test_box_plot_and_summary_stats_match_numpy(counts, monkeypatch, slice_rows):
    monkeypatch.setattr(series, "MIN_SLICE_ROWS", slice_rows)
    box_stats = {
        row[0]: row[1:] for row in distributions.box_stats(counts, ["key"]).collect()
    }
    summaries = {
        row[0]: row[1:] for row in distributions.summarise(counts, ["key"]).collect()
    }
    for key, data in GROUPS.items():
        q1, median, q3 = np.percentile(data, [25, 50, 75])
        inliers = data[np.abs(data - (q1 + q3) / 2) <= 2 * (q3 - q1) + 1e-9]
        whiskers = min(inliers.min(), q1), max(inliers.max(), q3)
        expected_box = (len(data), q1, median, q3, *whiskers, len(data) - len(inliers))
        assert box_stats[key] == pytest.approx(expected_box, rel=1e-12)
        stddev = data.std(ddof=1) if len(data) > 1 else None
        expected_summary = (
            len(data),
            data.min(),
            data.max(),
            data.mean(),
            median,
            stddev,
        )
        assert list(summaries[key]) == approx_values(expected_summary)


def test_sigma_clipping_removes_only_extreme_outlier_from_large_group(spark):
    inliers = np.arange(25_000) / 1_000
    groups = {
        str(outlier): np.append(inliers, outlier)
        for outlier in (1e14, -1e20, 9.96921e36)
    }
    actual = clipping.compute_sigma_clipped_stats(
        compute_value_counts(spark, groups), ["key"]
    ).collect()
    expected = approx_values(
        [25_001, 25_000, 1, inliers.mean(), inliers.std(ddof=1), 0, 24.999]
    )
    assert [list(row[1:]) for row in actual] == [expected] * 3


@pytest.mark.parametrize("tail", [3, 100, clipping.TAIL_VALUES])
def test_sigma_clipping_matches_numpy_for_any_tail_length(counts, tail):
    actual = clipping.compute_sigma_clipped_stats(
        counts, ["key"], tail_values=tail
    ).collect()
    assert len(actual) == len(GROUPS)
    for key, *stats in actual:
        retained, n_passes = GROUPS[key], 0
        while len(retained) > 1:
            inliers = retained[
                np.abs(retained - retained.mean()) <= 3 * retained.std(ddof=1) + 1e-9
            ]
            if len(inliers) == len(retained):
                break
            retained, n_passes = inliers, n_passes + 1
        stddev = retained.std(ddof=1) if len(retained) > 1 else None
        expected_counts = len(GROUPS[key]), len(retained), n_passes
        expected = [
            *expected_counts,
            retained.mean(),
            stddev,
            retained.min(),
            retained.max(),
        ]
        assert stats == approx_values(expected)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-30, 30), min_size=1, max_size=200))
def test_histogram_matches_numpy_for_values_on_bin_edges(spark, tenths):
    data = [tenth / 10 for tenth in tenths]
    bin_counts, edges = np.histogram(data, 30)
    bins_df = distributions.histogram(compute_value_counts(spark, {"all": data}))
    assert values(bins_df, *bins_df.columns) == list(
        zip(range(30), edges, edges[1:], bin_counts)
    )


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "empty"])
def test_approximate_quartile_rank_error_is_within_one_percent(spark, folders, tables):
    groups = {}
    for row in run_sql(FLATTEN_FOR_ANALYSIS, folders[tables]).to_pylist():
        for metric in ("temperature", "humidity", "wind_speed"):
            if row[metric] is not None:
                groups.setdefault((row["city"], metric), []).append(row[metric])
    actual = exploration.approx_box_quartiles(spark, folders[tables]).collect()
    assert len(actual) == len(groups)
    for row in actual:
        data = np.array(groups[row.city, row.metric])
        assert (row.n_values, row.min_value, row.max_value) == (
            len(data),
            data.min(),
            data.max(),
        )
        assert row.min_value <= row.q1 <= row.median_value <= row.q3 <= row.max_value
        for quantile, estimate in {
            0.25: row.q1,
            0.5: row.median_value,
            0.75: row.q3,
        }.items():
            assert (data < estimate).sum() <= (quantile + 0.01) * len(data) + 1
            assert (data <= estimate).sum() >= (quantile - 0.01) * len(data) - 1


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "empty"])
def test_approximate_distinct_counts_are_within_five_percent(spark, folders, tables):
    exact_rows = run_sql(EXACT_DISTINCT_KEYS, folders[tables]).to_pylist()
    expected = {row["ingestion_date"]: row for row in exact_rows}
    actual = monitoring.approx_distinct_keys(spark, folders[tables]).collect()
    assert len(actual) == len(expected)
    for row in actual:
        assert row.n_rows == expected[row.ingestion_date]["n_rows"]
        for name in ("distinct_keys", "distinct_city_hours"):
            assert row[name] == pytest.approx(
                expected[row.ingestion_date][name], rel=0.05, abs=2
            )
