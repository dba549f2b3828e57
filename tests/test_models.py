"""Evaluate models on held-out data and check their invariants."""

import numpy as np
import pytest

from tests.support import at, fact, create_df, run_sql, values, write_tables
from vanehouse.models import climates, growth
from vanehouse.operators import gauges
from vanehouse.queries import forecasts, monitoring
from vanehouse.queries.shared_sql import LATEST_FORECAST_CTE


def load_train_test_split(data_dir, measure):
    sql = f"""WITH {LATEST_FORECAST_CTE}
        SELECT early.id, early.{measure}::DOUBLE AS early, newest.{measure}::DOUBLE AS final,
            day(observation_time) % 3 = 0 AS held_out
        FROM fact_weather_hourly AS early JOIN newest USING (city_id, observation_time)
        WHERE early.id <> newest.id AND early.{measure} + newest.{measure} IS NOT NULL ORDER BY 1"""
    examples = run_sql(sql, data_dir).to_pandas()
    return examples[~examples.held_out], examples[examples.held_out]


def make_early_and_final_facts(hours, **final_values):
    early_facts = [
        fact(2 * hour, hour=hour, fetched=at(-48), cloud_cover=None) for hour in hours
    ]
    return early_facts + [
        fact(2 * hour + 1, hour=hour, **final_values) for hour in hours
    ]


def test_temperature_correction_beats_raw_forecast_on_held_out_days(spark, folders):
    _, held_out = load_train_test_split(folders["sf0.01"], "temperature_2m")
    actual = (
        forecasts.temperature_correction(spark, folders["sf0.01"])
        .orderBy("id")
        .toPandas()
    )
    assert actual.id.tolist() == held_out.id.tolist()
    assert actual.final_temperature.astype(float).tolist() == held_out.final.tolist()
    mae = np.abs(actual.predicted_temperature.values - held_out.final.values).mean()
    assert mae <= 0.9 * (held_out.early - held_out.final).abs().mean()


def test_rain_probabilities_beat_base_rate_on_held_out_days(spark, folders):
    training, held_out = load_train_test_split(folders["sf0.01"], "precipitation")
    actual = (
        forecasts.rain_probability(spark, folders["sf0.01"]).orderBy("id").toPandas()
    )
    assert actual.id.tolist() == held_out.id.tolist()
    assert actual.final_rain.tolist() == (held_out.final >= 0.1).tolist()
    baseline_brier_score = (
        ((training.final >= 0.1).mean() - actual.final_rain) ** 2
    ).mean()
    assert (
        (actual.probability - actual.final_rain) ** 2
    ).mean() <= 0.8 * baseline_brier_score


def test_held_out_days_do_not_leak_into_training(spark, tmp_path):
    held_out_facts = make_early_and_final_facts(
        range(24, 48), temperature_2m=6, precipitation=3
    )
    data_dir = write_tables(tmp_path, facts=held_out_facts)
    predicted = values(
        forecasts.temperature_correction(spark, data_dir), "predicted_temperature"
    )
    assert predicted == [1] * 24
    probabilities = values(forecasts.rain_probability(spark, data_dir), "probability")
    assert probabilities == pytest.approx([0.5] * 24)


def test_models_fit_constant_training_data(spark, tmp_path):
    two_day_facts = make_early_and_final_facts(
        range(48), temperature_2m=3, precipitation=0
    )
    data_dir = write_tables(tmp_path, facts=two_day_facts)
    predicted = values(
        forecasts.temperature_correction(spark, data_dir), "predicted_temperature"
    )
    assert predicted == pytest.approx([3] * 24, abs=1)
    assert max(values(forecasts.rain_probability(spark, data_dir), "probability")) < 0.1


@pytest.mark.parametrize(
    "query",
    [
        forecasts.temperature_correction,
        forecasts.rain_probability,
        forecasts.climate_clusters,
        monitoring.volume_anomalies,
    ],
)
def test_empty_tables_return_empty_results(spark, folders, query):
    assert query(spark, folders["empty"]).collect() == []


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_clusters_converge_and_explain_half_the_variance(spark, folders, tables):
    avg_exprs = ", ".join(
        f"avg({column}) AS {alias}"
        for alias, column in climates.PROFILE_FEATURES.items()
    )
    sql = f"SELECT city_id, {avg_exprs} FROM fact_weather_hourly GROUP BY 1 ORDER BY 1"
    expected = run_sql(sql, folders[tables]).to_pandas().dropna()
    actual = (
        forecasts.climate_clusters(spark, folders[tables]).orderBy("city_id").toPandas()
    )
    np.testing.assert_allclose(actual[expected.columns], expected)

    profiles = actual[list(climates.PROFILE_FEATURES)]
    labels = actual.cluster_id.values
    points = ((profiles - profiles.mean()) / profiles.std(ddof=0)).fillna(0).values
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).all()
    assert assigned_sq_distances.sum() <= 0.5 * (points**2).sum()


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    facts_df = create_df(
        spark, "facts", [fact(n, n, temperature_2m=n % 2) for n in range(6)]
    )
    clustered_df = climates.cluster_cities(climates.city_profiles(facts_df))
    pairs = set(values(clustered_df, "cluster_id", "mean_temperature"))
    assert sorted(label for label, _ in pairs) == [0, 1]


def test_flags_stalls_surges_and_drops_but_not_restarts_or_gaps(spark):
    growth_by_step = {**dict.fromkeys(range(30, 70), 0), 10: 90, 20: -40}
    total, samples = 10_000.0, []
    for minute in range(70 * 5):
        total += growth_by_step.get(minute // 5, 9 + minute % 3)
        reported_value = {24: 0.0, 29: float("nan"), 34: None}.get(minute, total)
        if not 70 <= minute < 85:
            sample = {"sample_time": at(0, 60 * minute), "sample_value": reported_value}
            samples += [
                {**sample, "exporter": "main", "metric": gauges.RAW_DOCUMENTS}
            ] * 2
    classified_df = growth.flag_anomalies(
        growth.growth_rates(create_df(spark, "samples", samples))
    )
    expected_verdicts = {
        10: "surge",
        20: "drop",
        **dict.fromkeys(range(30, 70), "stall"),
    }
    anomalies = values(
        classified_df.where("verdict <> 'normal'"), "step_start", "verdict"
    )
    assert anomalies == [
        (at(0, 300 * step), verdict) for step, verdict in expected_verdicts.items()
    ]


def find_anomalous_steps(spark, value_fn, minutes=range(120)):
    """Return (minute, verdict) for each anomaly in the series ``value_fn(minute, baseline)``."""
    series_labels = {"exporter": "main", "metric": gauges.RAW_DOCUMENTS}
    samples = [
        {
            **series_labels,
            "sample_time": at(0, 60 * m),
            "sample_value": value_fn(m, 1_000.0 + 10 * m),
        }
        for m in minutes
    ]
    classified_df = growth.flag_anomalies(
        growth.growth_rates(create_df(spark, "samples", samples))
    )
    anomalies = values(
        classified_df.where("verdict <> 'normal'"), "step_start", "verdict"
    )
    return [((start - at(0)).seconds // 60, verdict) for start, verdict in anomalies]


@pytest.mark.parametrize(("after", "step"), [(range(65, 120), 65), ((), 60)])
def test_flags_surge_just_before_gap_or_end_of_series(spark, after, step):
    def add_surge(minute, baseline):
        return baseline + 100_000 * (minute >= 60)

    assert find_anomalous_steps(spark, add_surge, [*range(61), *after]) == [
        (step, "surge")
    ]


def test_flags_total_stuck_at_zero_from_start_or_after_drop(spark):
    assert find_anomalous_steps(spark, lambda *_: 0.0) == [
        (m, "stall") for m in range(5, 120, 5)
    ]
    anomalies = find_anomalous_steps(
        spark, lambda minute, baseline: baseline * (minute < 62)
    )
    assert anomalies == [(60, "drop"), *((m, "stall") for m in range(65, 120, 5))]


def test_clustering_raises_if_not_converged(spark):
    points = np.random.default_rng(0).uniform(size=(300, 4)).tolist()
    profiles_df = spark.createDataFrame(points, list(climates.PROFILE_FEATURES))
    with pytest.raises(ArithmeticError, match="still change"):
        climates.cluster_cities(profiles_df, n_starts=1, max_iterations=1)
