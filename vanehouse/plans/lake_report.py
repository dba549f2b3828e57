"""Exploratory report on the raw lake: summary statistics and source tables for four charts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from vanehouse.operators import distributions, exploration, volumes
from vanehouse.operators.exploration import BOX_METRICS, CITY_METRIC_KEYS
from vanehouse.operators.flatten import flatten_for_analysis
from vanehouse.operators.rows import sum_or_zero, union_all
from vanehouse.schemas import ANALYSIS_METRICS, DOUBLE
from vanehouse.session import checkpoint_dataframe
from vanehouse.sources.reports import publish_report, publish_reports


def write_lake_report(documents: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the report tables to ``output_dir`` and return them keyed by name.

    The lake is scanned three times: for document counts, for value counts per city and metric,
    and for the time series. All other tables and statistics derive from the two sets of counts.
    """
    flattened = flatten_for_analysis(documents)
    null_counts = struct(
        *(count_if(isnull(name)).alias(name) for name in documents.columns)
    )
    document_stats = checkpoint_dataframe(
        documents.groupBy("city").agg(
            count("*").alias("n_documents"), null_counts.alias("nulls")
        )
    )
    document_counts = document_stats.drop("nulls")
    with_undated_flag = flattened.withColumn("undated", isnull("doc_timestamp"))
    unpivoted = with_undated_flag.unpivot(
        ["city", "undated"], list(ANALYSIS_METRICS), "metric", "value"
    )
    value_counts = distributions.value_counts(unpivoted, [*CITY_METRIC_KEYS, "undated"])
    counts_with_nulls = checkpoint_dataframe(
        distributions.reaggregate_counts(value_counts, CITY_METRIC_KEYS)
    )
    non_null_counts = counts_with_nulls.where(col("value").isNotNull())
    is_precipitation = col("metric") == "precipitation"
    precipitation_counts = checkpoint_dataframe(
        distributions.reaggregate_counts(
            non_null_counts.where(is_precipitation), ["metric"]
        )
    )
    box_plot_counts = non_null_counts.where(col("metric").isin(*BOX_METRICS))

    reports = publish_reports(
        documents.sparkSession,
        output_dir,
        shapes=lambda: _build_lake_profile(document_stats, value_counts),
        city_ranking=lambda: volumes.rank_cities(document_counts),
        temperature_series=lambda: exploration.city_series(flattened),
        precipitation_histogram=lambda: distributions.histogram(precipitation_counts),
        box_stats=lambda: distributions.box_stats(box_plot_counts, CITY_METRIC_KEYS),
    )

    hourly_row_counts = counts_with_nulls.where(is_precipitation)
    hours_by_city = hourly_row_counts.groupBy("city").agg(
        F.sum("n_rows").alias("hourly_rows")
    )
    statistics = _build_summary_statistics(
        document_counts, hours_by_city, precipitation_counts, reports["box_stats"]
    )
    return {
        **reports,
        "statistics": publish_report(statistics, output_dir, "statistics"),
    }


def _build_lake_profile(
    document_stats: DataFrame, value_counts: DataFrame
) -> DataFrame:
    """Build the same result as ``profile_lake`` from pre-aggregated counts."""

    def count_hourly_rows(condition: Column, metric: str = "temperature") -> Column:
        return sum_or_zero(when((col("metric") == metric) & condition, col("n_rows")))

    columns = document_stats.schema["nulls"].dataType.names
    raw_null_counts = {name: sum_or_zero(col("nulls")[name]) for name in columns}
    flat_null_counts = {
        "city": count_hourly_rows(isnull("city")),
        "doc_timestamp": count_hourly_rows(col("undated")),
        "forecast_time": count_hourly_rows(lit(False)),
        **{
            metric: count_hourly_rows(isnull("value"), metric)
            for metric in ANALYSIS_METRICS
        },
    }
    raw_profile = exploration.build_profile_from_aggregates(
        document_stats, "raw", sum_or_zero("n_documents"), raw_null_counts
    )
    flat_profile = exploration.build_profile_from_aggregates(
        value_counts, "flat", count_hourly_rows(lit(True)), flat_null_counts
    )
    return raw_profile.union(flat_profile)


def _build_summary_statistics(
    document_counts: DataFrame,
    hours_by_city: DataFrame,
    precipitation_counts: DataFrame,
    box_stats: DataFrame,
) -> DataFrame:
    """Return the summary statistics as rows of ``statistic``, ``city`` and ``figure``."""
    precipitation_aggregates = {
        f"precipitation_{name}": F.max(f"{name}_value")
        for name in ("min", "max", "mean", "median", "stddev")
    }
    medians = {
        f"{metric}_median": F.max(when(col("metric") == metric, col("median_value")))
        for metric in BOX_METRICS
    }
    totals = {"total_cities": count("*"), "total_documents": sum_or_zero("n_documents")}
    summaries = [
        _figures(document_counts, [], totals),
        _figures(hours_by_city, [], {"hourly_rows": sum_or_zero("hourly_rows")}),
        _figures(
            distributions.summarise(precipitation_counts, ["metric"]),
            [],
            precipitation_aggregates,
        ),
        _figures(document_counts, ["city"], {"documents": F.sum("n_documents")}),
        _figures(union_all([hours_by_city, box_stats]), ["city"], medians),
    ]
    return union_all(summaries).select("statistic", "city", "figure")


def _figures(
    df: DataFrame, group_keys: list[str], aggregates: dict[str, Column]
) -> DataFrame:
    aggregated = df.groupBy(*group_keys).agg(
        *(expr.cast(DOUBLE).alias(name) for name, expr in aggregates.items())
    )
    return aggregated.unpivot(group_keys, list(aggregates), "statistic", "figure")
