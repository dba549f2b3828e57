"""Bias correction of early temperature forecasts against the final forecast."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, cos, hour, lit, sin

from vanehouse.functions.numbers import clamp
from vanehouse.models.examples import MAX_LEAD_DAYS, lead_days
from vanehouse.schemas import DOUBLE

# Larger revisions come from faulty readings; clamping limits their effect on the least-squares fit.
MAX_REVISION_DEGREES = 8


def train_correction(
    examples: DataFrame,
    path: str,
    max_lead_days: float = MAX_LEAD_DAYS,
    max_revision: float = MAX_REVISION_DEGREES,
) -> None:
    """Regress the forecast revision on lead time and time of day, and save the model to ``path``.

    ``path`` must not exist yet. The fit includes a prior of one zero-revision example, so a model
    trained on empty input applies no correction.
    """
    features = _features(max_lead_days)
    revision = col("final_value") - col("temperature_2m")
    observed = examples.select(
        array_to_vector(array(*features)).alias("features"),
        clamp(revision, -max_revision, max_revision).alias("label"),
    )
    zero_vector = array_to_vector(array_repeat(lit(0.0), len(features)))
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        zero_vector, lit(0.0)
    )
    LinearRegression(solver="normal", regParam=1e-3).fit(observed.union(prior)).save(
        path
    )


def correct_temperatures(
    forecasts: DataFrame, path: str, max_lead_days: float = MAX_LEAD_DAYS
) -> DataFrame:
    """Add ``predicted_temperature`` using the model at ``path``. Pass the limit used in training."""
    features = array_to_vector(array(*_features(max_lead_days)))
    with_features = forecasts.withColumn("features", features)
    corrected = col("temperature_2m").cast(DOUBLE) + col("prediction")
    predictions = LinearRegressionModel.load(path).transform(with_features)
    return predictions.select(
        *forecasts.columns, corrected.alias("predicted_temperature")
    )


def _features(max_lead_days: float) -> list[Column]:
    day_angle = hour("observation_time") * (2 * math.pi / 24)
    lead_time = lead_days(max_lead_days)
    return [lead_time, lead_time**2, sin(day_angle), cos(day_angle)]
