"""Common table expressions (CTEs) and fragments shared by the SQL queries."""

from vanehouse.schemas import MEASURE_TYPES, MEASURES, REQUESTED_VARIABLES

MEASURE_LIST = ", ".join(MEASURES)
FACT_KEY = "city_id, observation_time, ingestion_time"

# Cast via VARCHAR so DuckDB rounds the shortest decimal representation, matching warehouse writes.
MEASURE_CAST_EXPRS = {
    name: (
        f"try_cast({name}::VARCHAR AS {data_type.simpleString()})"
        if data_type.typeName() == "decimal"
        else f"try_cast(trunc({name}) AS INT)"
    )
    for name, data_type in MEASURE_TYPES.items()
}

# Explode each document's hourly arrays (``positions``), then filter to valid timestamps (``hours``).
HOURS_CTE = rf"""
entries AS (
    SELECT doc_id, city, doc_timestamp, ingestion_timestamp,
        {" AND ".join(f"payload.hourly.{name} IS NOT NULL" for name in MEASURES)} AS complete,
        payload.hourly.soil_temperature_0_to_7cm IS NOT NULL
            AND payload.hourly.soil_moisture_0_to_7cm IS NOT NULL AS has_soil,
        unnest(range(len(payload.hourly.time)))::INT AS hour_index,
        unnest(payload.hourly.time) AS time_text,
        {", ".join(f"unnest(payload.hourly.{name}) AS {name}" for name in REQUESTED_VARIABLES)}
    FROM raw_weather
),
positions AS (
    SELECT *,
        CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:[0-5]\d)?')
            THEN try_cast(time_text AS TIMESTAMP) END AS observation_time
    FROM entries WHERE hour_index IS NOT NULL
),
hours AS (SELECT * FROM positions WHERE observation_time IS NOT NULL)"""

# Records that pass the staging constraints; ``place`` is the global row number before filtering.
RECORDS_CTE = f"""{HOURS_CTE},
placed AS (SELECT *, row_number() OVER (ORDER BY doc_id, hour_index) AS place FROM positions),
records AS (
    SELECT place, hour_index, city AS city_name, observation_time,
        ingestion_timestamp AS ingestion_time,
        {", ".join(f"{expr} AS {name}" for name, expr in MEASURE_CAST_EXPRS.items())},
        doc_id AS source_doc_id
    FROM (
        SELECT * FROM placed
        WHERE complete AND observation_time IS NOT NULL AND ingestion_timestamp IS NOT NULL
            AND length(city) <= 100 AND length(doc_id) <= 50
            AND {" AND ".join(f"({name} IS NULL) = ({expr} IS NULL)" for name, expr in MEASURE_CAST_EXPRS.items())}
    )
)"""

# The facts that promotion inserts. Expects the candidate rows in a relation named ``offered``.
INSERTED_FACTS_CTE = f"""
winners AS (
    SELECT offered.*, city_id FROM offered JOIN dim_cities USING (city_name)
    QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY id) = 1
),
inserted AS (
    SELECT *, id - (SELECT min(id) FROM offered) + 1
        + (SELECT greatest(max(id), 0) FROM fact_weather_hourly) AS fact_id
    FROM winners ANTI JOIN fact_weather_hourly USING ({FACT_KEY})
)"""

PENDING_STAGING_ROWS = "SELECT * FROM fact_weather_hourly_staging WHERE NOT processed"

# Classify each API response by error type, and parse the body of valid responses as JSON.
CLASSIFIED_RESPONSES_CTE = """
rated AS (
    SELECT *, CASE
        WHEN status_code IS NULL THEN 'no_answer'
        WHEN status_code >= 400 THEN 'http'
        WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'json'
    END AS error_kind
    FROM api_responses
),
answers AS (
    SELECT *, try_cast(CASE WHEN error_kind IS NULL THEN body END AS JSON) AS answer FROM rated
)"""

# The latest forecast version for each city and hour.
LATEST_FORECAST_CTE = """
newest AS (
    SELECT *, observation_time::DATE AS forecast_date
    FROM fact_weather_hourly WHERE city_id IS NOT NULL
    QUALIFY ingestion_time = max(ingestion_time) OVER (PARTITION BY city_id, observation_time)
)"""

NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"

# ``city_name`` with its UTF-8 bytes decoded as Latin-1 (mojibake).
DOUBLE_ENCODED_NAME = """array_to_string(
    [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(city_name), '..')], '')"""
