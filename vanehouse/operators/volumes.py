"""Data volume metrics for the lake and the warehouse.

To avoid join skew, facts are always aggregated by ``city_id`` before city names are joined, so even
a large city contributes only one row to the join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from vanehouse.functions.status import RATIO_THRESHOLDS, completeness_pct
from vanehouse.operators.rows import sum_or_zero, union_all
from vanehouse.schemas import HOURS_PER_DOCUMENT, MEASURE_SUM, STAGING_KEY

# 2**14 HyperLogLog registers estimate a distinct count with a standard error below 1%.
_SKETCH_BITS = 14


def count_documents_by_city(documents: DataFrame) -> DataFrame:
    """Count documents per raw city value, including null and cities missing from the dimension."""
    return documents.groupBy("city").agg(count("*").alias("n_documents"))


def compute_city_totals(document_counts: DataFrame) -> DataFrame:
    """Compute the total cities and documents in the result of ``count_documents_by_city``."""
    return document_counts.agg(
        count("*").alias("total_cities"),
        sum_or_zero("n_documents").alias("total_documents"),
    )


def rank_cities(document_counts: DataFrame) -> DataFrame:
    """Rank the result of ``count_documents_by_city``, largest first; ties share a rank.

    Only the distinct counts are sorted, and N documents have fewer than sqrt(2N) of those.
    """
    histogram = document_counts.groupBy("n_documents").agg(count("*").alias("n_cities"))
    rank_window = Window.orderBy(desc("n_documents"))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = histogram.select(
        "n_documents",
        (F.sum("n_cities").over(rank_window) - col("n_cities") + 1).alias("city_rank"),
        F.sum("n_cities").over(unbounded_window).alias("total_cities"),
        F.sum(col("n_cities") * col("n_documents"))
        .over(unbounded_window)
        .alias("total_documents"),
    )
    return document_counts.join(ranks, "n_documents").select("city", *ranks.columns)


def facts_by_city_id(facts: DataFrame) -> DataFrame:
    """Count facts per ``city_id`` across all versions; null ids form one group."""
    return facts.groupBy("city_id").agg(count("*").alias("fact_rows"))


def join_city_names(fact_counts: DataFrame, cities: DataFrame) -> DataFrame:
    """Join city names to the result of ``facts_by_city_id``, dropping unmatched rows on both sides."""
    return fact_counts.join(cities, "city_id").select("city_name", "fact_rows")


def city_coverage(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute row and version counts, the time range and two checksums for each city with facts."""
    coverage = facts.groupBy("city_id").agg(
        count("*").alias("fact_rows"),
        count_distinct("ingestion_time").alias("n_versions"),
        F.min("observation_time").alias("first_hour"),
        F.max("observation_time").alias("last_hour"),
        F.sum("temperature_2m").cast(MEASURE_SUM).alias("temperature_sum"),
        F.sum("precipitation").cast(MEASURE_SUM).alias("precipitation_sum"),
    )
    return coverage.join(cities, "city_id").select("city_name", *coverage.columns[1:])


def compute_daily_coverage(facts: DataFrame) -> DataFrame:
    """Compute metrics per ingestion date for reconciling two copies of the fact table."""
    return facts.groupBy(
        col("ingestion_time").cast("date").alias("ingestion_date")
    ).agg(
        count("*").alias("fact_rows"),
        count_distinct("city_id").alias("n_cities"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.min("observation_time").alias("first_hour"),
        F.max("observation_time").alias("last_hour"),
        F.sum("precipitation").cast(MEASURE_SUM).alias("precipitation_sum"),
    )


def summarize_staging_backlog(staging: DataFrame) -> DataFrame:
    """Summarize backlog size and age per city, plus a total row with a null city name."""
    is_pending = ~col("processed")
    by_city = staging.groupBy("city_name").agg(
        count("*").alias("total_rows"),
        count_if(is_pending).alias("unprocessed_rows"),
        count_if(is_pending.isNull()).alias("unflagged_rows"),
        F.min(when(is_pending, col("created_at"))).alias("oldest_pending"),
    )
    count_columns = ("total_rows", "unprocessed_rows", "unflagged_rows")
    overall = by_city.agg(
        *(sum_or_zero(name).alias(name) for name in count_columns),
        F.min("oldest_pending").alias("oldest_pending"),
    )
    return union_all([by_city, overall])


def approx_distinct_keys(staging: DataFrame) -> DataFrame:
    """Estimate distinct keys and city-hours per ingestion date, plus a total row with a null date.

    The total row merges the daily sketches, so the table is scanned once.
    """
    keys_by_metric = {
        "distinct_keys": STAGING_KEY,
        "distinct_city_hours": STAGING_KEY[:2],
    }
    daily = staging.groupBy(
        col("ingestion_time").cast("date").alias("ingestion_date")
    ).agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_agg(xxhash64(*key), _SKETCH_BITS).alias(n)
            for n, key in keys_by_metric.items()
        ),
    )
    overall = daily.agg(
        sum_or_zero("n_rows").alias("n_rows"),
        *(hll_union_agg(n).alias(n) for n in keys_by_metric),
    )
    return union_all([daily, overall]).withColumns(
        {n: hll_sketch_estimate(n) for n in keys_by_metric}
    )


def processing_ratio(
    documents: DataFrame,
    facts: DataFrame,
    cities: DataFrame,
    hours_per_document: int = HOURS_PER_DOCUMENT,
) -> DataFrame:
    """Compare stored and expected fact counts per city in the lake, plus a total with a null city."""
    document_counts = count_documents_by_city(documents)
    fact_counts = facts_by_city_id(facts)
    city_fact_counts = join_city_names(fact_counts, cities).withColumnRenamed(
        "city_name", "city"
    )
    by_city = (
        document_counts.dropna()
        .join(city_fact_counts, "city", "left")
        .fillna(0, "fact_rows")
    )
    overall = union_all([document_counts, fact_counts]).agg(
        *(sum_or_zero(name).alias(name) for name in ("n_documents", "fact_rows"))
    )
    ratio_pct = completeness_pct(
        col("fact_rows"), col("n_documents"), hours_per_document
    )
    return union_all([by_city, overall]).select(
        "city",
        col("n_documents").alias("raw_documents"),
        "fact_rows",
        ratio_pct.alias("ratio_pct"),
        RATIO_THRESHOLDS.colour(ratio_pct).alias("ratio_status"),
    )
