"""Monitoring metrics, as rows of ``metric``, ``city`` and ``sample_value``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vanehouse.operators.rows import sum_or_zero, union_all
from vanehouse.schemas import DOUBLE, STRING

# The published metric names, which dashboards and alerts depend on.
RAW_DOCUMENTS = "weather_raw_documents_total"
RAW_DOCUMENTS_BY_CITY = "weather_raw_documents_by_city"
PROCESSED_ROWS = "weather_processed_rows_total"
PROCESSED_ROWS_BY_CITY = "weather_processed_rows_by_city"
STAGING_ROWS = "weather_staging_rows_total"
STAGING_UNPROCESSED = "weather_staging_unprocessed_total"
COLLECTION_ERRORS = "weather_metrics_collection_errors_total"
LAST_COLLECTION = "weather_metrics_last_collection_timestamp"
EXPORTER_INFO = "weather_metrics_exporter_info"

# The two sources that an exporter collects from.
LAKE = "lake"
WAREHOUSE = "warehouse"


def lake_gauges(levels: DataFrame) -> DataFrame:
    """Build the lake gauges from any DataFrame with ``city`` and ``n_documents`` columns."""
    n_documents = F.sum("n_documents").alias("n_documents")
    by_city = levels.dropna(subset="n_documents").groupBy("city").agg(n_documents)
    return union_all(
        [
            _build_gauge(levels, RAW_DOCUMENTS, sum_or_zero("n_documents")),
            _build_gauge(
                by_city, RAW_DOCUMENTS_BY_CITY, col("n_documents"), city="city"
            ),
        ]
    )


def warehouse_gauges(levels: DataFrame) -> DataFrame:
    """Build the warehouse gauges from ``WAREHOUSE_LEVELS`` rows."""
    by_city = levels.dropna(subset=["city_name", "fact_rows"])
    metric_cols = {
        PROCESSED_ROWS: "fact_rows",
        STAGING_ROWS: "total_rows",
        STAGING_UNPROCESSED: "unprocessed_rows",
    }
    totals = levels.agg(
        *(
            sum_or_zero(column).cast(DOUBLE).alias(metric)
            for metric, column in metric_cols.items()
        )
    )
    return union_all(
        [
            _build_gauge(
                by_city, PROCESSED_ROWS_BY_CITY, col("fact_rows"), city="city_name"
            ),
            totals.unpivot([], list(metric_cols), "metric", "sample_value"),
        ]
    )


def _build_gauge(
    df: DataFrame, metric: str, value: Column, city: str | None = None
) -> DataFrame:
    return df.select(
        lit(metric).alias("metric"),
        (col(city) if city else lit(None).cast(STRING)).alias("city"),
        value.cast(DOUBLE).alias("sample_value"),
    )
