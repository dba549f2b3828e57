"""Predict, from an early forecast, the probability that the final forecast shows rain."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, lit, log1p, rint

from vanehouse.functions.numbers import clamp
from vanehouse.models.examples import MAX_LEAD_DAYS, lead_days
from vanehouse.schemas import DOUBLE

RAIN_THRESHOLD_MM = 0.1
# Precipitation is capped at this value when building features.
MAX_MM = 50
RAIN_INPUTS = ("cloud_cover", "relative_humidity_2m")


def is_rainy(precipitation: Column) -> Column:
    """Return whether the hourly precipitation meets the rain threshold."""
    return precipitation >= RAIN_THRESHOLD_MM


def train_rain_model(
    examples: DataFrame,
    path: str,
    max_lead_days: float = MAX_LEAD_DAYS,
    max_mm: float = MAX_MM,
) -> None:
    """Fit a logistic regression and save it to ``path``, which must not exist yet.

    The features are binned, so the examples aggregate into a bounded number of weighted rows and
    the cost of a solver iteration does not grow with the history. A prior of one positive and one
    negative example keeps the fit defined when the data contains only one class.
    """
    feature_exprs = _features(max_lead_days, max_mm)
    features = [
        feature.alias(f"feature_{index}") for index, feature in enumerate(feature_exprs)
    ]
    label = is_rainy(col("final_value")).cast(DOUBLE)
    observed = examples.select(*features, label.alias("label"))
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        *(lit(0.0) for _ in features), col("id").cast(DOUBLE)
    )
    weighted = (
        observed.union(prior)
        .groupBy(*observed.columns)
        .agg(count("*").cast(DOUBLE).alias("weight"))
        .withColumn("features", array_to_vector(array(*observed.columns[:-1])))
    )
    LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4).fit(weighted).save(
        path
    )


def predict_rain(
    forecasts: DataFrame,
    path: str,
    max_lead_days: float = MAX_LEAD_DAYS,
    max_mm: float = MAX_MM,
) -> DataFrame:
    """Add ``probability`` using the model at ``path``. Pass the limits used in training."""
    features = array_to_vector(array(*_features(max_lead_days, max_mm)))
    with_features = forecasts.withColumn("features", features)
    predictions = LogisticRegressionModel.load(path).transform(with_features)
    return predictions.select(
        *forecasts.columns, vector_to_array("probability")[1].alias("probability")
    )


def _features(max_lead_days: float, max_mm: float) -> list[Column]:
    """Build binned rain, cloud, humidity and lead time features; impute null percentages as 50."""
    precipitation_mm = coalesce(clamp(col("precipitation"), 0, max_mm), lit(0.0))
    rain_flag = is_rainy(precipitation_mm).cast(DOUBLE)
    log_amount = rint(log1p(precipitation_mm) * 5) / 5
    percentages = [
        coalesce(clamp(col(name), 0, 100), lit(50.0)) for name in RAIN_INPUTS
    ]
    cloud_cover, humidity = (rint(percentage / 10) / 10 for percentage in percentages)
    lead_time = rint(lead_days(max_lead_days))
    return [
        rain_flag,
        log_amount,
        cloud_cover,
        humidity,
        lead_time,
        rain_flag * lead_time,
    ]
