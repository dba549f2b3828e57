"""Watermarks that track each incremental job's progress through the lake."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    lit,
)

from vanehouse.functions.times import time_literal
from vanehouse.operators.rows import global_max, union_all
from vanehouse.operators.series import OrderedSeries, running_sum, total
from vanehouse.session import checkpoint_dataframe

# The job registered in every new warehouse, and the watermark of a job that has never run.
DEFAULT_JOB = "spark_weather_transform"
INITIAL_WATERMARK = datetime(2000, 1, 1)

# Documents are timestamped before they are stored, so loads look this far behind the watermark.
DEFAULT_LOOKBACK = timedelta(hours=1)


def get_watermark(watermarks: DataFrame, job_name: str) -> datetime:
    """Return the watermark for ``job_name`` (exact match), defaulting to ``INITIAL_WATERMARK``."""
    job_watermarks = watermarks.where(col("job_name") == job_name)
    return (
        job_watermarks.agg(F.max("last_processed_timestamp")).first()[0]
        or INITIAL_WATERMARK
    )


def compute_job_backlogs(
    watermarks: DataFrame, documents: DataFrame, lookback: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute each named job's current and next watermark and its new and lookback document counts.

    Watermarks and fetches are unioned into one timeline, so a single running document count serves
    all jobs and avoids a cross join between jobs and documents.
    """
    fetches = checkpoint_dataframe(
        documents.groupBy(col("ingestion_timestamp").alias("moment"))
        .agg(count("*").alias("n_documents"))
        .dropna()
    )
    watermark = coalesce("last_processed_timestamp", time_literal(INITIAL_WATERMARK))
    bounds = create_map(
        lit("mark"), watermark, lit("lookback"), watermark - lit(lookback)
    )
    job_bounds = watermarks.dropna(subset="job_name").select(
        "id",
        "job_name",
        explode(bounds).alias("probe", "moment"),
        lit(0).alias("n_documents"),
    )
    # A fetch has a null job name, so it sorts before a bound with the same timestamp and is
    # included in that bound's running count.
    timeline = union_all([fetches, job_bounds])
    cumulative_counts = OrderedSeries(
        timeline, [], ["moment", "job_name", "probe"], min_slice_rows=1_000
    ).annotate(
        timeline,
        passed=running_sum(col("n_documents")),
        all_documents=total(col("n_documents")),
    )
    return (
        cumulative_counts.dropna(subset="job_name")
        .groupBy("id", "job_name")
        .agg(
            F.max("moment").alias("current_mark"),
            (F.max("all_documents") - F.max("passed")).alias("new_documents"),
            (F.max("passed") - F.min("passed")).alias("lookback_documents"),
        )
        .withColumn(
            "next_mark", greatest("current_mark", global_max(fetches, "moment"))
        )
    )
