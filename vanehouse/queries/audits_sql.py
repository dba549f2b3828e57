"""SQL equivalents of the queries in ``queries.audits``."""

from vanehouse.operators.audits import PLAUSIBLE_RANGES
from vanehouse.queries.shared_sql import (
    DOUBLE_ENCODED_NAME,
    FACT_KEY,
    HOURS_CTE,
    PENDING_STAGING_ROWS,
    MEASURE_CAST_EXPRS,
)
from vanehouse.schemas import MEASURES

_RULES = [
    ("city_name", "not_null", "city IS NULL"),
    ("ingestion_time", "not_null", "ingestion_timestamp IS NULL"),
    ("city_name", "too_long", "length(city) > 100"),
    ("source_doc_id", "too_long", "length(doc_id) > 50"),
    *(
        (name, "out_of_range", f"{name} IS NOT NULL AND {expr} IS NULL")
        for name, expr in MEASURE_CAST_EXPRS.items()
    ),
]

CONSTRAINT_VIOLATIONS = f"WITH {HOURS_CTE} " + " UNION ALL ".join(
    f"""SELECT doc_id, hour_index, '{column}' AS column_name, '{rule}' AS rule_name
    FROM hours WHERE complete AND {violation_condition}"""
    for column, rule, violation_condition in _RULES
)

DOCUMENT_DEFECTS = f"""
WITH {HOURS_CTE},
timed AS (
    SELECT doc_id, count(*) AS n_valid, count(DISTINCT observation_time) AS n_distinct
    FROM hours GROUP BY doc_id
),
sized AS (
    SELECT doc_id, city, coalesce(len(payload.hourly.time), 0)::INT AS n_positions,
        [{", ".join(f"len(payload.hourly.{name})" for name in MEASURES)}] AS lengths
    FROM raw_weather
)
SELECT doc_id, city, n_positions,
    (n_positions - coalesce(n_valid, 0))::INT AS bad_times,
    coalesce(n_valid - n_distinct, 0)::INT AS repeated_times,
    (7 - list_count(lengths))::INT AS missing_lists,
    len([n FOR n IN lengths IF n <> n_positions])::INT AS ragged_lists,
    CASE WHEN missing_lists = 0 THEN coalesce(n_valid, 0) ELSE 0 END::INT AS n_records,
    n_records = 168 AND bad_times + repeated_times + ragged_lists = 0 AS sound
FROM sized LEFT JOIN timed USING (doc_id)
"""

DUPLICATE_KEYS = """
SELECT 'fact_weather_hourly_staging' AS table_name, city_name, observation_time, ingestion_time,
    count(*) AS n_rows
FROM fact_weather_hourly_staging GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'raw_weather', city, NULL, ingestion_timestamp, count(*)
FROM raw_weather WHERE city IS NOT NULL AND ingestion_timestamp IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_ROWS = """
WITH names AS (
    SELECT 'fact_weather_hourly_staging' AS table_name, city_name, count(*) AS n_rows,
        count(*) FILTER (processed) AS lost_rows, count(*) FILTER (NOT processed) AS pending_rows
    FROM fact_weather_hourly_staging GROUP BY city_name
    UNION ALL
    SELECT 'raw_weather', city, count(*), NULL, NULL FROM raw_weather GROUP BY city
    UNION ALL
    SELECT 'locations', city, count(*), NULL, NULL FROM locations GROUP BY city
)
SELECT * FROM names ANTI JOIN dim_cities USING (city_name) WHERE city_name IS NOT NULL
"""

REPAIR_CITY_NAMES = f"""
WITH unknown AS (
    SELECT city, count(*) AS n_documents FROM raw_weather ANTI JOIN dim_cities ON city = city_name
    WHERE city IS NOT NULL GROUP BY city
),
known AS (SELECT *, {DOUBLE_ENCODED_NAME} AS slip FROM dim_cities)
SELECT city, n_documents,
    CASE WHEN city = slip THEN 'encoding' WHEN city_id IS NOT NULL THEN 'spelling'
        ELSE 'unmatched' END AS repair_kind,
    city_id, city_name
FROM unknown LEFT JOIN known ON city = slip
    OR lower(nfc_normalize(trim(city, ' '))) = lower(nfc_normalize(trim(city_name, ' ')))
QUALIFY row_number() OVER (PARTITION BY city ORDER BY repair_kind, city_id) = 1
"""

STAGING_OUTCOMES = f"""
WITH resolved AS (
    SELECT *, min(id) FILTER (NOT processed) OVER (PARTITION BY {FACT_KEY}) AS first_pending
    FROM fact_weather_hourly_staging LEFT JOIN dim_cities USING (city_name)
)
SELECT resolved.id, city_id,
    CASE WHEN processed IS NOT false THEN 'not_pending'
        WHEN city_id IS NULL THEN 'unknown_city'
        WHEN stored.id IS NOT NULL THEN 'already_stored'
        WHEN first_pending < resolved.id THEN 'duplicate'
        ELSE 'inserted' END AS outcome,
    CASE WHEN processed IS NOT NULL THEN true END AS processed_after
FROM resolved LEFT JOIN fact_weather_hourly AS stored USING ({FACT_KEY})
"""

DISCARDED_CONFLICTS = " UNION ALL ".join(
    f"""SELECT staged.id AS staging_id, '{name}' AS measure_name, stored.id AS fact_id,
        stored.{name}::DECIMAL(12, 2) AS stored_value, staged.{name}::DECIMAL(12, 2) AS staged_value
    FROM ({PENDING_STAGING_ROWS}) AS staged JOIN dim_cities USING (city_name)
    JOIN fact_weather_hourly AS stored USING ({FACT_KEY})
    WHERE stored.{name} IS DISTINCT FROM staged.{name}""" for name in MEASURES
)

RECONCILE_LAKE_WAREHOUSE = f"""
WITH {HOURS_CTE},
lake AS (
    SELECT DISTINCT city_id, observation_time, ingestion_timestamp AS ingestion_time, 1 AS in_lake
    FROM hours JOIN dim_cities ON city = city_name
    WHERE complete AND ingestion_timestamp IS NOT NULL
)
SELECT city_id, ingestion_time, count(in_lake) AS lake_hours, count(id) AS fact_hours,
    count(*) - count(id) AS missing_hours, count(*) - count(in_lake) AS extra_hours,
    CASE WHEN lake_hours = 0 THEN 'not_in_lake' WHEN fact_hours = 0 THEN 'not_loaded'
        WHEN missing_hours = 0 THEN 'complete' ELSE 'incomplete' END AS load_state
FROM (FROM lake FULL JOIN fact_weather_hourly USING ({FACT_KEY}))
WHERE city_id IS NOT NULL GROUP BY city_id, ingestion_time
"""

IMPLAUSIBLE_READINGS = " UNION ALL ".join(
    f"""SELECT id, {FACT_KEY}, source_doc_id, '{name}' AS measure_name, {name}::DOUBLE AS reading
    FROM fact_weather_hourly WHERE {name} < {low} OR {name} > {high}"""
    for name, (low, high) in PLAUSIBLE_RANGES.items()
)

LOCATION_CONFLICTS = """
WITH entries AS (
    SELECT *, row_number() OVER () AS entry FROM locations WHERE COLUMNS(*) IS NOT NULL
)
SELECT a.city, a.latitude, a.longitude,
    CASE WHEN a.city <> b.city THEN 'place_with_several_names'
        WHEN a.latitude = b.latitude AND a.longitude = b.longitude THEN 'listed_twice'
        ELSE 'name_at_several_places' END AS conflict
FROM entries AS a JOIN entries AS b ON a.entry <> b.entry
    AND (a.city = b.city OR a.latitude = b.latitude AND a.longitude = b.longitude)
UNION
SELECT city, a.latitude, a.longitude, 'moved_from_dimension'
FROM entries AS a JOIN dim_cities AS stored ON city = city_name
WHERE try_cast(a.latitude::VARCHAR AS DECIMAL(8, 5)) IS DISTINCT FROM stored.latitude
    OR try_cast(a.longitude::VARCHAR AS DECIMAL(8, 5)) IS DISTINCT FROM stored.longitude
"""
