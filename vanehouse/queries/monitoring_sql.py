"""SQL equivalents of the queries in ``queries.monitoring``."""

from vanehouse.queries.loads_sql import LAKE_AND_PENDING

_RECENT_SAMPLES_CTES = """
usable AS (SELECT DISTINCT * FROM metric_samples WHERE NOT isnan(sample_value)),
recent AS (
    SELECT *, time_bucket(INTERVAL 15 SECOND, sample_time) AS step_start FROM usable
    WHERE sample_time >= (SELECT max(sample_time) FROM metric_samples) - INTERVAL 1 HOUR
),
ratios AS (
    SELECT exporter, sample_time, facts.sample_value * 100 / (raw.sample_value * 168) AS reading,
        CASE WHEN reading >= 80 THEN 'green' WHEN reading >= 50 THEN 'yellow' ELSE 'red' END
            AS colour
    FROM usable AS raw JOIN usable AS facts USING (exporter, sample_time)
    WHERE raw.metric = 'weather_raw_documents_total' AND raw.sample_value <> 0
        AND facts.metric = 'weather_processed_rows_total'
        AND coalesce(raw.city, raw.source_name, facts.city, facts.source_name) IS NULL
)"""

RAW_DOCUMENT_COUNT = "SELECT count(*) AS n_documents FROM raw_weather"

RAW_DOCUMENTS_BY_CITY = (
    "SELECT city, count(*) AS n_documents FROM raw_weather GROUP BY city"
)

FACT_ROW_COUNT = "SELECT count(*) AS fact_rows FROM fact_weather_hourly"

FACT_ROWS_BY_CITY = """
SELECT city_name, count(*) AS fact_rows
FROM fact_weather_hourly JOIN dim_cities USING (city_id) GROUP BY city_name
"""

STREAM_METRICS = f"""
SELECT 'weather_raw_documents_by_city' AS metric, city, count(*)::DOUBLE AS sample_value
FROM raw_weather GROUP BY city
UNION ALL SELECT 'weather_raw_documents_total', NULL, count(*) FROM raw_weather
UNION ALL SELECT 'weather_processed_rows_total', NULL, count(*) FROM fact_weather_hourly
UNION ALL SELECT 'weather_processed_rows_by_city', * FROM ({FACT_ROWS_BY_CITY})
UNION ALL SELECT 'weather_staging_rows_total', NULL, count(*) FROM fact_weather_hourly_staging
UNION ALL SELECT 'weather_staging_unprocessed_total', NULL, count(*)
FROM fact_weather_hourly_staging WHERE NOT processed
"""

METRICS_SNAPSHOT = (
    f"{STREAM_METRICS} UNION ALL SELECT 'weather_metrics_exporter_info', NULL, 1"
)

RECURRING_LOAD_METRICS = f"""
WITH {LAKE_AND_PENDING},
steps (step, metric, city, change) AS (
    SELECT 1, * FROM ({STREAM_METRICS})
    UNION ALL SELECT 2, 'weather_metrics_collection_errors_total', NULL, 1
    UNION ALL SELECT 3, 'weather_staging_rows_total', NULL, count(*) FROM records
    UNION ALL SELECT 3, 'weather_staging_unprocessed_total', NULL, count(*) FROM records
    UNION ALL SELECT 4, 'weather_staging_unprocessed_total', NULL, -count(*) FROM offered
    UNION ALL SELECT 4, 'weather_processed_rows_total', NULL, count(*) FROM inserted
    UNION ALL SELECT 4, 'weather_processed_rows_by_city', city_name, count(*)
    FROM inserted GROUP BY city_name
)
SELECT snapshot_number, metric, city, sum(change) AS sample_value
FROM steps JOIN (VALUES (1), (2), (3), (4)) AS taken (snapshot_number) ON step <= snapshot_number
GROUP BY ALL
"""

STREAM_DOCUMENT_VOLUME = """
SELECT city, date_trunc('hour', ingestion_timestamp) AS hour_start, count(*) AS n_documents,
    coalesce(sum(len(payload.hourly.time)), 0)::BIGINT AS n_positions,
    count(*) FILTER (coalesce(len(payload.hourly.time), 0) = 0) AS empty_documents
FROM raw_weather WHERE ingestion_timestamp IS NOT NULL GROUP BY ALL
"""

STREAM_ERROR_STATUS = """
SELECT exporter, source_name, count(*) AS n_polls, count(*) FILTER (NOT ok) AS errors_total,
    CASE WHEN errors_total >= 5 THEN 'red' WHEN errors_total >= 1 THEN 'yellow' ELSE 'green' END
        AS colour,
    max(poll_time) FILTER (ok) AS last_success,
    arg_max(ok, poll_time) FILTER (ok IS NOT NULL) AS latest_ok
FROM (SELECT DISTINCT * FROM collector_polls) GROUP BY exporter, source_name
"""

STAGING_BACKLOG = """
SELECT city_name, count(*) AS total_rows, count(*) FILTER (NOT processed) AS unprocessed_rows,
    count(*) FILTER (processed IS NULL) AS unflagged_rows,
    min(created_at) FILTER (NOT processed) AS oldest_pending
FROM fact_weather_hourly_staging GROUP BY ROLLUP (city_name)
"""

PROCESSING_RATIO = f"""
WITH counts AS (
    SELECT city, n_documents AS raw_documents, coalesce(fact_rows, 0) AS fact_rows
    FROM ({RAW_DOCUMENTS_BY_CITY}) LEFT JOIN ({FACT_ROWS_BY_CITY}) ON city = city_name
    WHERE city IS NOT NULL
    UNION ALL
    SELECT NULL, ({RAW_DOCUMENT_COUNT}), ({FACT_ROW_COUNT})
)
SELECT *, fact_rows / nullif(raw_documents * 168, 0) * 100 AS ratio_pct,
    CASE WHEN raw_documents = 0 THEN NULL
        WHEN fact_rows * 100 >= raw_documents * 168 * 80 THEN 'green'
        WHEN fact_rows * 100 >= raw_documents * 168 * 50 THEN 'yellow'
        ELSE 'red' END AS ratio_status
FROM counts
"""

LATEST_METRIC_VALUES = f"""
WITH {_RECENT_SAMPLES_CTES}
SELECT exporter, metric, city, source_name, sample_time, sample_value FROM recent
QUALIFY sample_time = max(sample_time) OVER (PARTITION BY exporter, metric, city, source_name)
"""

VOLUME_DASHBOARD = f"""
WITH {_RECENT_SAMPLES_CTES},
latest AS (
    SELECT exporter, map(list(concat_ws('/', metric, source_name)), list(sample_value)) AS series
    FROM ({LATEST_METRIC_VALUES}) WHERE city IS NULL GROUP BY exporter
),
latest_ratios AS (
    SELECT * FROM ratios SEMI JOIN recent USING (sample_time)
    QUALIFY sample_time = max(sample_time) OVER (PARTITION BY exporter)
)
SELECT exporter, series['weather_raw_documents_total'] AS raw_documents,
    series['weather_processed_rows_total'] AS processed_rows,
    series['weather_staging_unprocessed_total'] AS staging_unprocessed,
    reading AS ratio_pct, colour AS ratio_status,
    series['weather_metrics_collection_errors_total/lake'] AS lake_errors,
    series['weather_metrics_collection_errors_total/warehouse'] AS warehouse_errors,
    series['weather_metrics_last_collection_timestamp'] * 1000 AS last_collection_ms
FROM latest LEFT JOIN latest_ratios USING (exporter)
"""

VOLUME_OVER_TIME = f"""
WITH {_RECENT_SAMPLES_CTES}
SELECT exporter, step_start,
    arg_max(sample_value, sample_time) FILTER (metric LIKE '%raw%') AS raw_documents,
    arg_max(sample_value, sample_time) FILTER (metric LIKE '%processed%') AS processed_rows
FROM recent WHERE city IS NULL AND source_name IS NULL
    AND metric IN ('weather_raw_documents_total', 'weather_processed_rows_total')
GROUP BY ALL
"""

CITY_VOLUME_OVER_TIME = f"""
WITH {_RECENT_SAMPLES_CTES}
SELECT exporter, city, step_start,
    arg_max(sample_value, sample_time) FILTER (metric LIKE '%raw%') AS raw_documents,
    arg_max(sample_value, sample_time) FILTER (metric LIKE '%processed%') AS processed_rows
FROM recent WHERE city IS NOT NULL AND source_name IS NULL
    AND metric IN ('weather_raw_documents_by_city', 'weather_processed_rows_by_city')
GROUP BY ALL
"""

THRESHOLD_STATUS = f"""
WITH {_RECENT_SAMPLES_CTES},
readings AS (
    SELECT exporter, 'errors' AS panel, source_name, sample_time, sample_value AS reading,
        CASE WHEN reading >= 5 THEN 'red' WHEN reading >= 1 THEN 'yellow' ELSE 'green' END AS colour
    FROM usable WHERE metric = 'weather_metrics_collection_errors_total' AND city IS NULL
    UNION ALL
    SELECT exporter, 'ratio', NULL, sample_time, reading, colour FROM ratios
)
SELECT *, lag(colour) OVER (PARTITION BY exporter, panel, source_name ORDER BY sample_time)
    AS previous_colour
FROM readings QUALIFY colour IS DISTINCT FROM previous_colour
"""

COLLECTION_ERROR_COUNTS = """
SELECT exporter, source_name, poll_time,
    count(*) FILTER (NOT ok) OVER (PARTITION BY exporter, source_name ORDER BY poll_time)
        AS errors_total
FROM (SELECT DISTINCT * FROM collector_polls) QUALIFY errors_total >= 1
"""

LAST_COLLECTION_TIME = """
SELECT exporter, max(poll_time) FILTER (ok) AS last_collection,
    epoch_ms(date_trunc('millisecond', last_collection)) AS epoch_ms
FROM collector_polls GROUP BY exporter
"""

COLLECTION_OUTAGES = """
WITH polls AS (
    SELECT *, min(poll_time) FILTER (ok) OVER (
        PARTITION BY exporter, source_name ORDER BY poll_time DESC) AS recovered_at
    FROM (SELECT DISTINCT * FROM collector_polls)
)
SELECT exporter, source_name, min(poll_time) AS first_failure, max(poll_time) AS last_failure,
    count(*) AS failed_polls, recovered_at
FROM polls WHERE NOT ok GROUP BY ALL
"""

INGESTION_FRESHNESS = """
WITH gaps AS (
    SELECT *, epoch_us(fetched) - lag(epoch_us(fetched)) OVER (PARTITION BY city ORDER BY fetched)
        AS gap
    FROM (SELECT DISTINCT city, ingestion_timestamp AS fetched FROM raw_weather)
    WHERE fetched IS NOT NULL
)
SELECT city, count(*) AS n_fetches, max(fetched) AS last_fetch,
    (epoch_us((SELECT max(fetched) FROM gaps)) - epoch_us(max(fetched))) / 1e6 AS age_seconds,
    max(gap) / 1e6 AS longest_gap_seconds,
    sum(greatest(gap // 10000000 - 1, 0))::BIGINT AS missed_polls
FROM gaps GROUP BY city
"""

SERVICE_LATENCY = """
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_requests,
    count(*) - count(status_code) AS unanswered, median(took) AS median_ms,
    quantile_cont(took, 0.95) AS p95_ms, max(took) AS max_ms
FROM (SELECT *, if(status_code IS NULL, NULL, elapsed_ms::DOUBLE) AS took FROM api_responses)
GROUP BY ALL
"""

LOAD_LATENCY = """
SELECT ingestion_time::DATE AS ingestion_date, count(*) AS fact_rows,
    count(*) - count(latency) AS untimed_rows, count(*) FILTER (latency > 20) AS late_rows,
    quantile_cont(latency, 0.5) AS median_seconds, quantile_cont(latency, 0.95) AS p95_seconds,
    max(latency) AS max_seconds
FROM (
    SELECT *, (epoch_us(created_at) - epoch_us(ingestion_time)) / 1e6 AS latency
    FROM fact_weather_hourly
)
GROUP BY ALL
"""

# The exact counts that ``approx_distinct_keys`` estimates.
EXACT_DISTINCT_KEYS = """
SELECT ingestion_date, count(*) AS n_rows,
    count(DISTINCT (city_name, observation_time, ingestion_time)) AS distinct_keys,
    count(DISTINCT (city_name, observation_time)) AS distinct_city_hours
FROM (SELECT *, ingestion_time::DATE AS ingestion_date FROM fact_weather_hourly_staging)
GROUP BY ROLLUP (ingestion_date)
"""
