"""Cluster cities with similar weather."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from vanehouse.functions.numbers import ratio
from vanehouse.session import checkpoint_dataframe

PROFILE_FEATURES = {
    "mean_temperature": "temperature_2m",
    "mean_precipitation": "precipitation",
    "mean_humidity": "relative_humidity_2m",
    "mean_wind_speed": "wind_speed_10m",
}


def city_profiles(facts: DataFrame) -> DataFrame:
    """Average the four measures per city across all versions, dropping cities that lack any."""
    means = [
        ratio(F.sum(name), count(name)).alias(feature)
        for feature, name in PROFILE_FEATURES.items()
    ]
    return facts.groupBy("city_id").agg(*means).dropna()


def cluster_cities(
    profiles: DataFrame,
    n_clusters: int = 4,
    n_starts: int = 3,
    max_iterations: int = 10_000,
) -> DataFrame:
    """Add ``cluster_id`` by running k-means to convergence on the standardised profiles.

    K-means finds only a local optimum, so the best of ``n_starts`` runs is kept. Raises
    ``ArithmeticError`` if that run has not converged within ``max_iterations``.
    """
    profiles = checkpoint_dataframe(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*_standardise_features(profiles)))
    )
    kmeans = KMeans(
        k=n_clusters, tol=0.0, maxIter=max_iterations + 1, predictionCol="cluster_id"
    )
    best_model = min(
        (kmeans.setSeed(seed).fit(features_df) for seed in range(n_starts)),
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )
    if best_model.summary.numIter > max_iterations:
        raise ArithmeticError(
            f"cities still change clusters after {max_iterations} iterations"
        )
    return best_model.transform(features_df).drop("features")


def _standardise_features(profiles: DataFrame) -> list[Column]:
    stats = profiles.agg(
        *(array(avg(name), stddev_pop(name)) for name in PROFILE_FEATURES)
    ).first()
    return [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(PROFILE_FEATURES, stats, strict=True)
    ]
