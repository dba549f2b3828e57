"""Training examples that pair early forecasts with the final one for the same city and hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofmonth

from vanehouse.functions.numbers import clamp
from vanehouse.functions.times import SECONDS_PER_DAY, whole_seconds_between
from vanehouse.operators.versions import get_superseded_versions
from vanehouse.schemas import FACT_KEY
from vanehouse.session import checkpoint_dataframe

# Longer forecast lead times are capped at this value.
MAX_LEAD_DAYS = 10


def split_examples(
    facts: DataFrame, target: str, *input_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return training and holdout examples whose early and final ``target`` are both present.

    Every third day of the month is held out. Splitting by whole days keeps the versions of an
    hour, and the hours of one weather event, in the same split. The label is ``final_value``.
    """
    labelled_df = get_superseded_versions(facts, [target]).withColumn(
        "final_value", col("final")[target]
    )
    examples = checkpoint_dataframe(
        labelled_df.select("id", *FACT_KEY, target, *input_cols, "final_value").dropna(
            subset=[target, "final_value"]
        )
    )
    is_holdout = dayofmonth(col("observation_time").cast("date")) % 3 == 0
    return examples.where(~is_holdout), examples.where(is_holdout)


def lead_days(max_days: float) -> Column:
    """Return the approximate lead time in days; models absorb the timestamps' clock offset."""
    seconds = whole_seconds_between(col("ingestion_time"), col("observation_time"))
    return clamp(seconds / SECONDS_PER_DAY, 0, max_days)
