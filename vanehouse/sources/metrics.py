"""Storage for the metrics collected by an exporter."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vanehouse.functions.times import EPOCH, time_literal
from vanehouse.operators.rows import add_missing_columns
from vanehouse.schemas import (
    LAKE_SUMMARY,
    METRIC_SAMPLES,
    POLLS,
    STRING,
    WAREHOUSE_LEVELS,
)
from vanehouse.sources.table import Table


class MetricStore:
    """One exporter's metric history, poll log and latest counts for each source."""

    def __init__(self, spark: SparkSession, path: str, exporter: str = "default"):
        self.spark = spark
        self.path = path
        self.exporter = exporter
        self.samples = Table(
            spark,
            f"{path}/metric_samples",
            METRIC_SAMPLES,
            dated_by="sample_time",
            optional=True,
        )
        self.polls = Table(spark, f"{path}/collector_polls", POLLS, optional=True)
        self.lake_levels = Table(
            spark, f"{path}/lake_levels", LAKE_SUMMARY, optional=True
        )
        self.warehouse_levels = Table(
            spark, f"{path}/warehouse_levels", WAREHOUSE_LEVELS, optional=True
        )

    def samples_around(self, now: datetime | None, lookback: timedelta) -> DataFrame:
        """Read the daily partitions covering ``lookback`` before ``now`` (the latest sample if None)."""
        partition_dates = [
            date.fromisoformat(directory.day)
            for directory in self.samples.version().folders
        ]
        end_date = now.date() if now else max(partition_dates, default=EPOCH.date())
        return self.samples.read_between(
            end_date - timedelta(lookback.days + 1), end_date
        )

    def append_snapshot(
        self, metrics_df: DataFrame, sample_time: datetime
    ) -> DataFrame:
        """Append ``metrics_df`` to the history at ``sample_time`` and return the written rows."""
        default_columns = {
            "sample_time": time_literal(sample_time),
            "exporter": lit(self.exporter),
            "source_name": lit(None).cast(STRING),
        }
        return self.samples.append(
            add_missing_columns(metrics_df, default_columns)
        ).rows
