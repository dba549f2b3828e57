"""SQL equivalents of the queries in ``queries.loads``."""

from vanehouse.queries.shared_sql import (
    CLASSIFIED_RESPONSES_CTE,
    DOUBLE_ENCODED_NAME,
    FACT_KEY,
    INSERTED_FACTS_CTE,
    MEASURE_LIST,
    NUMBER_TYPES,
    PENDING_STAGING_ROWS,
    RECORDS_CTE,
)
from vanehouse.schemas import REQUESTED_VARIABLES

_VALUE_COLUMNS = f"{MEASURE_LIST}, source_doc_id"
_STAGING_COLUMNS = f"id, city_name, observation_time, ingestion_time, {_VALUE_COLUMNS}"

_APPENDED_CTES = f"""{RECORDS_CTE},
appended AS (
    SELECT *, place + (SELECT greatest(max(id), 0) FROM fact_weather_hourly_staging) AS id
    FROM records
)"""

LAKE_AND_PENDING = f"""{_APPENDED_CTES},
offered AS (SELECT {_STAGING_COLUMNS} FROM ({PENDING_STAGING_ROWS}) UNION ALL SELECT {_STAGING_COLUMNS} FROM appended),
{INSERTED_FACTS_CTE}"""

_INCREMENTAL_CTES = """
mark AS (
    SELECT coalesce(max(last_processed_timestamp), TIMESTAMP '2000-01-01') AS mark
    FROM etl_watermark WHERE job_name = 'lake_hourly_load'
),
selected AS (
    SELECT doc_id, city, ingestion_timestamp,
        greatest((FROM mark), max(ingestion_timestamp) OVER ()) AS new_mark
    FROM raw_weather WHERE ingestion_timestamp > (FROM mark) - INTERVAL 1 HOUR
)"""

_NUMBER_LISTS = ", ".join(
    f"""{name} := CASE WHEN json_type(answer, '$.hourly.{name}') = 'ARRAY' THEN
        [CASE WHEN json_type(e) IN {NUMBER_TYPES} THEN e::DOUBLE END
            FOR e IN json_extract(answer, '$.hourly.{name}[*]')] END"""
    for name in REQUESTED_VARIABLES
)

# New ids depend on how the lake is partitioned across tasks, so this query and APPEND_STAGING omit them.
TRANSFORM_AND_LOAD = f"""
WITH {LAKE_AND_PENDING}
SELECT id, {FACT_KEY}, {_VALUE_COLUMNS}, false AS is_new FROM fact_weather_hourly
UNION ALL
SELECT NULL, {FACT_KEY}, {_VALUE_COLUMNS}, true FROM inserted
"""

SCHEDULED_LOAD_CYCLE = f"""
WITH {LAKE_AND_PENDING}
SELECT cycle_number,
    (SELECT count(*) FROM dim_cities) AS n_cities,
    (SELECT count(*) FROM raw_weather) AS documents_read,
    (SELECT count(*) FROM records) AS rows_staged,
    (SELECT count(*) FROM hours WHERE complete) - (SELECT count(*) FROM records)
        AS rows_quarantined,
    CASE cycle_number WHEN 1 THEN (SELECT count(*) FROM inserted) ELSE 0 END AS rows_processed,
    (SELECT count(*) FROM inserted) + (SELECT count(*) FROM fact_weather_hourly) AS total_fact,
    0::BIGINT AS remaining_staging
FROM (VALUES (1), (2)) AS cycles (cycle_number)
"""

RESPONSES_TO_WAREHOUSE = f"""
WITH {CLASSIFIED_RESPONSES_CTE},
raw_weather AS (
    SELECT lpad((row_number() OVER (ORDER BY response_id))::VARCHAR, 20, '0') AS doc_id, city,
        fetched_at AS doc_timestamp, fetched_at AS ingestion_timestamp,
        struct_pack(hourly := struct_pack(
            time := json_extract_string(answer, '$.hourly.time[*]'), {_NUMBER_LISTS})) AS payload
    FROM answers WHERE error_kind IS NULL
),
fact_weather_hourly AS (SELECT * FROM main.fact_weather_hourly WHERE false),
{RECORDS_CTE}, offered AS (SELECT *, place AS id FROM records), {INSERTED_FACTS_CTE}
SELECT city_name, count(*) AS fact_rows, count(DISTINCT ingestion_time) AS n_versions,
    min(observation_time) AS first_hour, max(observation_time) AS last_hour,
    sum(temperature_2m)::DECIMAL(20, 2) AS temperature_sum,
    sum(precipitation)::DECIMAL(20, 2) AS precipitation_sum
FROM inserted GROUP BY city_name
"""

INCREMENTAL_LOAD = f"""
WITH {_INCREMENTAL_CTES}, {RECORDS_CTE},
offered AS (SELECT *, place AS id FROM records SEMI JOIN selected ON source_doc_id = doc_id),
{INSERTED_FACTS_CTE}
SELECT doc_id, count(source_doc_id) AS inserted_rows, new_mark
FROM selected LEFT JOIN inserted ON source_doc_id = doc_id GROUP BY ALL
"""

INCREMENTAL_DOCUMENTS = f"WITH {_INCREMENTAL_CTES} SELECT * FROM selected"

STREAM_LOAD = f"""
WITH {RECORDS_CTE}, offered AS (SELECT *, place AS id FROM records), {INSERTED_FACTS_CTE}
SELECT {FACT_KEY}, {_VALUE_COLUMNS} FROM inserted
"""

APPEND_STAGING = f"""
WITH {RECORDS_CTE} SELECT {_STAGING_COLUMNS}, false AS processed FROM (SELECT *, NULL::BIGINT AS id FROM records)
"""

ARCHIVE_OLD_HISTORY = f"""
WITH listed (table_name, row_id, ingestion_time, may_go) AS (
    SELECT 'raw_weather', doc_id, ingestion_timestamp, true FROM raw_weather
    UNION ALL
    SELECT 'fact_weather_hourly_staging', id::VARCHAR, ingestion_time, processed
    FROM fact_weather_hourly_staging
    UNION ALL
    SELECT 'fact_weather_hourly', id::VARCHAR, ingestion_time,
        city_id IS NOT NULL AND wanted IS NULL
            AND ingestion_time < max(ingestion_time) OVER (PARTITION BY city_id, observation_time)
    FROM fact_weather_hourly LEFT JOIN (
        SELECT DISTINCT {FACT_KEY}, true AS wanted
        FROM ({PENDING_STAGING_ROWS}) JOIN dim_cities USING (city_name)
    ) USING ({FACT_KEY})
)
SELECT table_name, row_id, ingestion_time,
    coalesce(may_go AND ingestion_time < max(ingestion_time) OVER () - INTERVAL 168 HOUR, false)
        AS archived
FROM listed
"""

PROMOTE_STAGING = f"""
WITH offered AS ({PENDING_STAGING_ROWS}), {INSERTED_FACTS_CTE}
SELECT fact_id AS id, {FACT_KEY}, {_VALUE_COLUMNS} FROM inserted
"""

RESUME_INTERRUPTED_LOAD = f"""
WITH offered AS ({PENDING_STAGING_ROWS}), {INSERTED_FACTS_CTE},
facts AS (
    SELECT city_id, temperature_2m, true AS was_stored FROM fact_weather_hourly
    UNION ALL
    SELECT city_id, temperature_2m, false FROM inserted
)
SELECT city_id, count(*) FILTER (was_stored) AS facts_before, count(*) AS facts_after,
    count(*) AS distinct_ids, sum(temperature_2m)::DECIMAL(20, 2) AS temperature_sum,
    0::BIGINT AS remaining_staging
FROM facts GROUP BY city_id
"""

LOAD_REPORT = f"""
WITH offered AS ({PENDING_STAGING_ROWS}), {INSERTED_FACTS_CTE}
SELECT count(*) AS rows_processed,
    count(*) + (SELECT count(*) FROM fact_weather_hourly) AS total_fact,
    0::BIGINT AS remaining_staging
FROM inserted
"""

BACKFILL_LOST_FACTS = f"""
WITH slips AS (SELECT city_id, {DOUBLE_ENCODED_NAME} AS city_name FROM dim_cities),
resolved AS (
    SELECT staged.*, coalesce(exact.city_id, slips.city_id) AS city_id,
        exact.city_id IS NULL AS repaired
    FROM fact_weather_hourly_staging AS staged
    LEFT JOIN dim_cities AS exact USING (city_name) LEFT JOIN slips USING (city_name)
    WHERE processed
)
SELECT {FACT_KEY}, {_VALUE_COLUMNS}, repaired
FROM resolved ANTI JOIN fact_weather_hourly USING ({FACT_KEY}) WHERE city_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY id) = 1
"""

COMPACT_STAGING = """
SELECT *, count(*) OVER same AS n_copies FROM fact_weather_hourly_staging
WINDOW same AS (PARTITION BY city_name, observation_time, ingestion_time, processed)
QUALIFY id = min(id) OVER same
"""

STORE_FACTS_BY_DATE = """
SELECT ingestion_time::DATE AS ingestion_date, count(*) AS fact_rows,
    count(DISTINCT city_id) AS n_cities, min(id) AS min_id, max(id) AS max_id,
    min(observation_time) AS first_hour, max(observation_time) AS last_hour,
    sum(precipitation)::DECIMAL(20, 2) AS precipitation_sum
FROM fact_weather_hourly GROUP BY ALL
"""

WRITE_JDBC = f"SELECT {_STAGING_COLUMNS} FROM ({PENDING_STAGING_ROWS})"

ASSIGN_IDS = f"""
SELECT id AS staging_id, (SELECT coalesce(max(id), 0) FROM fact_weather_hourly)
    + row_number() OVER (ORDER BY ingestion_time, city_name, observation_time, id) AS new_id
FROM ({PENDING_STAGING_ROWS})
"""

READ_WAREHOUSE = "SELECT * FROM fact_weather_hourly"

PENDING_ROWS = PENDING_STAGING_ROWS

RESOLVE_CITY_IDS = f"""
SELECT pending.*, city_id FROM ({PENDING_STAGING_ROWS}) AS pending JOIN dim_cities USING (city_name)
"""

DEDUPE_BATCH = f"""
WITH offered AS ({PENDING_STAGING_ROWS}), {INSERTED_FACTS_CTE} SELECT id, {FACT_KEY}, {_VALUE_COLUMNS} FROM winners
"""

NEW_FACTS = f"""
WITH offered AS ({PENDING_STAGING_ROWS}), {INSERTED_FACTS_CTE} SELECT {FACT_KEY}, id, {_VALUE_COLUMNS} FROM inserted
"""

MARK_PROCESSED = """
SELECT id, processed OR NOT processed AS processed FROM fact_weather_hourly_staging
"""
