"""SQL equivalents of the queries in ``queries.ingestion``."""

from vanehouse.queries.shared_sql import CLASSIFIED_RESPONSES_CTE, NUMBER_TYPES
from vanehouse.schemas import REQUESTED_VARIABLES

_IS_COMPLETE = "city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
_N_HOURS = """CASE WHEN json_type(answer, '$.hourly.time') = 'ARRAY'
    THEN json_array_length(answer, '$.hourly.time')::INT END"""

READ_LOCATIONS = f"""
SELECT city, latitude, longitude, count(*) AS n_entries, {_IS_COMPLETE} AS complete
FROM locations GROUP BY city, latitude, longitude
"""

BUILD_REQUESTS = rf"""
SELECT city, latitude, longitude,
    'https://forecast.example/v1/forecast?latitude='
    || regexp_replace(latitude::VARCHAR::DECIMAL(38, 28)::VARCHAR, '(\.\d+?)0*$', '\1')
    || '&longitude='
    || regexp_replace(longitude::VARCHAR::DECIMAL(38, 28)::VARCHAR, '(\.\d+?)0*$', '\1')
    || '&hourly={"%2C".join(REQUESTED_VARIABLES)}&timezone=Europe%2FParis' AS url
FROM locations WHERE {_IS_COMPLETE}
"""

FETCH_FORECASTS = f"""
WITH {CLASSIFIED_RESPONSES_CTE},
latest AS (
    SELECT * EXCLUDE (city) FROM answers
    QUALIFY row_number() OVER (
        PARTITION BY latitude, longitude ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT city, latitude, longitude, response_id, status_code,
    CASE WHEN response_id IS NULL THEN 'no_answer' ELSE error_kind END AS error_kind,
    CASE WHEN answer IS NOT NULL THEN body END AS body
FROM locations LEFT JOIN latest USING (latitude, longitude) WHERE {_IS_COMPLETE}
"""

POLL_LIVE_SERVICE = f"""
WITH fetched AS (SELECT *, body::JSON AS answer FROM ({FETCH_FORECASTS}))
SELECT city, latitude, longitude,
    unnest(CASE WHEN (SELECT count(answer) FROM fetched) = 0 THEN [1, 2] ELSE [1] END)
        AS try_number,
    {_N_HOURS} AS n_hours, error_kind
FROM fetched
"""

PARSE_PAYLOADS = f"""
WITH {CLASSIFIED_RESPONSES_CTE},
wanted AS (
    SELECT response_id, answer, unnest({list(REQUESTED_VARIABLES)}) AS variable_name FROM answers
),
lists AS (
    SELECT response_id, variable_name, (answer -> 'hourly' -> variable_name)::JSON[] AS entries,
        [e::DOUBLE FOR e IN entries IF json_type(e) IN {NUMBER_TYPES}] AS numbers
    FROM wanted WHERE json_type(answer -> 'hourly' -> variable_name) = 'ARRAY'
)
SELECT response_id, variable_name, error_kind, len(entries)::INT AS n_entries,
    len(numbers)::INT AS n_numbers, list_min(numbers) AS min_value, list_max(numbers) AS max_value
FROM answers LEFT JOIN lists USING (response_id)
"""

PAYLOAD_PROFILE = f"""
WITH {CLASSIFIED_RESPONSES_CTE},
checked AS (SELECT response_id, CASE WHEN status_code = 200 THEN answer END AS answer FROM answers),
listed AS (
    SELECT *, CASE WHEN json_type(answer, '$.hourly') = 'OBJECT'
        THEN list_sort(json_keys(answer, '$.hourly')) END AS variables
    FROM checked
)
SELECT response_id, answer IS NOT NULL AS reachable,
    try_cast(answer ->> 'latitude' AS DOUBLE) AS latitude,
    try_cast(answer ->> 'longitude' AS DOUBLE) AS longitude,
    answer ->> 'timezone' AS timezone,
    try_cast(answer ->> 'elevation' AS DOUBLE) AS elevation,
    len(variables)::INT AS n_variables,
    CASE WHEN variables = [] THEN '' ELSE array_to_string(variables, ',') END AS variable_names,
    {_N_HOURS} AS n_timestamps
FROM listed
"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH {CLASSIFIED_RESPONSES_CTE},
objects AS (
    SELECT response_id, fetched_at, 'root' AS parent_key, answer AS content FROM answers
    UNION ALL
    SELECT response_id, fetched_at, 'hourly', answer -> 'hourly' FROM answers
)
SELECT parent_key, member.key AS key_name,
    CASE WHEN member.type IN {NUMBER_TYPES} THEN 'number'
        WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type,
    count(DISTINCT response_id) AS n_responses,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM objects, json_each(content) AS member
WHERE json_type(content) = 'OBJECT' GROUP BY ALL
"""

INGESTION_SUMMARY = f"""
WITH {CLASSIFIED_RESPONSES_CTE},
tries AS (
    SELECT dag_run_id, try_number, count(answer) AS success_count,
        count(error_kind) AS error_count, count(*) AS total_cities, count(answer) = 0 AS try_failed
    FROM answers GROUP BY ALL
)
SELECT *, first(try_failed) OVER (PARTITION BY dag_run_id ORDER BY try_number DESC) AS run_failed
FROM tries
"""

INGEST_FORECASTS = f"""
WITH {CLASSIFIED_RESPONSES_CTE}
SELECT response_id,
    printf('%016x', (response_id::HUGEINT + 9223372036854775808)::UBIGINT) || '-'
        || md5(concat_ws('/', dag_run_id, try_number, epoch_us(fetched_at))) AS doc_id,
    city, latitude, longitude, fetched_at AS doc_timestamp, fetched_at AS ingestion_timestamp,
    execution_date, dag_run_id, answer ->> 'timezone' AS timezone, {_N_HOURS} AS n_hours
FROM answers WHERE error_kind IS NULL
"""

STREAM_INGEST = INGEST_FORECASTS
WRAP_ENVELOPE = INGEST_FORECASTS

APPEND_RAW = """
SELECT try_cast(execution_date AS DATE) AS run_date, count(*) AS n_documents,
    sum(len(payload.hourly.time))::BIGINT AS n_hours
FROM raw_weather GROUP BY ALL
"""

READ_RAW = """
SELECT * EXCLUDE (payload), payload.elevation, len(payload.hourly.time)::INT AS n_hours,
    (len(payload.hourly.temperature_2m) - list_count(payload.hourly.temperature_2m))::INT
        AS null_temperatures,
    list_max(payload.hourly.temperature_2m) AS max_temperature
FROM raw_weather
"""

LAKE_JSON_ROUND_TRIP = READ_RAW
