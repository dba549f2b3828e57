"""SQL equivalents of the queries in ``queries.exploration``."""

from vanehouse.queries.records_sql import FLATTEN_FOR_ANALYSIS
from vanehouse.schemas import ANALYSIS_METRICS, DOCUMENTS

_METRIC_VALUES_CTES = f"""
flat AS ({FLATTEN_FOR_ANALYSIS}),
metric_values AS (
    SELECT * FROM flat UNPIVOT (value FOR metric IN ({", ".join(ANALYSIS_METRICS)}))
)"""

_BOX_PLOT_CTES = f"""{_METRIC_VALUES_CTES},
quartiles AS (
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1, median(value) OVER box AS median_value,
        quantile_cont(value, 0.75) OVER box AS q3
    FROM metric_values WHERE metric <> 'precipitation' WINDOW box AS (PARTITION BY city, metric)
),
boxed AS (
    SELECT *, CASE WHEN value < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
        WHEN value > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
    FROM quartiles
)"""

_PROFILED_TABLES = {
    "raw": ("raw_weather", DOCUMENTS.names),
    "flat": ("flat", ["city", "doc_timestamp", "forecast_time", *ANALYSIS_METRICS]),
}

EXPLORE_LAKE = f"""
WITH {_METRIC_VALUES_CTES}
SELECT 'documents' AS statistic, city, count(*)::DOUBLE AS figure FROM raw_weather GROUP BY city
UNION ALL SELECT 'total_documents', NULL, count(*) FROM raw_weather
UNION ALL SELECT 'total_cities', NULL, count(*) FROM (SELECT DISTINCT city FROM raw_weather)
UNION ALL SELECT 'hourly_rows', NULL, count(*) FROM flat
UNION ALL SELECT 'precipitation_min', NULL, min(precipitation) FROM flat
UNION ALL SELECT 'precipitation_max', NULL, max(precipitation) FROM flat
UNION ALL SELECT 'precipitation_mean', NULL, avg(precipitation) FROM flat
UNION ALL SELECT 'precipitation_median', NULL, median(precipitation) FROM flat
UNION ALL SELECT 'precipitation_stddev', NULL, stddev_samp(precipitation) FROM flat
UNION ALL SELECT 'temperature_median', city, median(temperature) FROM flat GROUP BY city
UNION ALL SELECT 'humidity_median', city, median(humidity) FROM flat GROUP BY city
UNION ALL SELECT 'wind_speed_median', city, median(wind_speed) FROM flat GROUP BY city
"""

TABLE_PROFILE = f"WITH {_METRIC_VALUES_CTES} " + " UNION ALL ".join(
    f"""SELECT '{frame_name}' AS frame_name, '{column}' AS column_name, count(*) AS n_rows,
        {len(columns)} AS n_columns, count(*) - count({column}) AS n_nulls FROM {relation}"""
    for frame_name, (relation, columns) in _PROFILED_TABLES.items()
    for column in columns
)

PREVIEW_ROWS = f"{FLATTEN_FOR_ANALYSIS} ORDER BY doc_id, hour_index LIMIT 5"

RANK_CITIES = """
SELECT city, count(*) AS n_documents, rank() OVER (ORDER BY count(*) DESC) AS city_rank,
    count(*) OVER () AS total_cities, (sum(count(*)) OVER ())::BIGINT AS total_documents
FROM raw_weather GROUP BY city
"""

CITY_TOTALS = """
SELECT count(DISTINCT [city]) AS total_cities, count(*) AS total_documents FROM raw_weather
"""

DISTINCT_CITIES = f"""
SELECT city, count(*) AS n_rows, count(DISTINCT forecast_time) AS n_hours,
    min(forecast_time) AS first_hour, max(forecast_time) AS last_hour
FROM ({FLATTEN_FOR_ANALYSIS}) GROUP BY city
"""

CITY_SERIES = f"""
SELECT doc_id, hour_index, city,
    row_number() OVER (PARTITION BY city
        ORDER BY forecast_time, doc_timestamp NULLS LAST, doc_id, hour_index) AS point_number,
    forecast_time, doc_timestamp, temperature
FROM ({FLATTEN_FOR_ANALYSIS})
"""

METRIC_VALUES = f"""
WITH {_METRIC_VALUES_CTES}
SELECT doc_id, hour_index, city, forecast_time, metric, value
FROM metric_values WHERE metric = 'precipitation'
"""

METRIC_SUMMARY = f"""
WITH {_METRIC_VALUES_CTES}
SELECT metric, count(value) AS n_values, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, median(value) AS median_value, stddev_samp(value) AS stddev_value
FROM (SELECT unnest({list(ANALYSIS_METRICS)}) AS metric) LEFT JOIN metric_values USING (metric)
GROUP BY metric
"""

METRIC_MEDIAN = f"""
SELECT 'precipitation' AS metric, median(precipitation) AS median_value
FROM ({FLATTEN_FOR_ANALYSIS})
"""

METRIC_HISTOGRAM = f"""
WITH rain AS ({METRIC_VALUES}),
bounds AS (
    SELECT CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS margin,
        min(value) - margin AS low, max(value) + margin AS high, (high - low) / 30 AS width,
        unnest(range(30))::INT AS bin_index
    FROM rain HAVING count(*) > 0
),
bins AS (
    SELECT bin_index, low + bin_index * width AS bin_lo,
        CASE bin_index WHEN 29 THEN high ELSE low + (bin_index + 1) * width END AS bin_hi
    FROM bounds
)
SELECT *, (SELECT count(*) FROM rain WHERE value >= bin_lo AND (value < bin_hi OR bin_index = 29))
    AS n_values
FROM bins
"""

BOX_STATS = f"""
WITH {_BOX_PLOT_CTES}
SELECT city, metric, count(*) AS n_values, q1, median_value, q3,
    least(q1, min(value) FILTER (side IS NULL)) AS whisker_lo,
    greatest(q3, max(value) FILTER (side IS NULL)) AS whisker_hi, count(side) AS n_outliers
FROM boxed GROUP BY city, metric, q1, median_value, q3
"""

BOX_OUTLIERS = f"""
WITH {_BOX_PLOT_CTES}
SELECT doc_id, hour_index, metric, city, forecast_time, value AS metric_value, side
FROM boxed WHERE side IS NOT NULL
"""

CLIPPED_CITY_STATS = f"""
WITH RECURSIVE {_METRIC_VALUES_CTES},
kept AS (
    SELECT city, metric, count(*) AS n_values, 0 AS n_rounds, list(value) AS kept_values,
        avg(value) AS mean_value, stddev_samp(value) AS stddev_value
    FROM metric_values WHERE metric <> 'precipitation' GROUP BY city, metric
    UNION ALL
    SELECT city, metric, n_values, n_rounds + 1, near, list_avg(near), list_stddev_samp(near)
    FROM (
        SELECT *, [v FOR v IN kept_values IF abs(v - mean_value) <= 3 * stddev_value + 1e-9] AS near
        FROM kept WHERE stddev_value IS NOT NULL
    )
    WHERE len(near) < len(kept_values)
)
SELECT city, metric, n_values, len(kept_values) AS n_kept, n_rounds, mean_value, stddev_value,
    list_min(kept_values) AS min_value, list_max(kept_values) AS max_value
FROM kept QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY city, metric)
"""
