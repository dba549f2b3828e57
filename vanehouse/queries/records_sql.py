"""SQL equivalents of the queries in ``queries.records``."""

from vanehouse.queries.shared_sql import HOURS_CTE, MEASURE_LIST, RECORDS_CTE
from vanehouse.schemas import MEASURES

_TYPED_MEASURES = """temperature_2m, precipitation, wind_speed_10m,
    try_cast(trunc(wind_direction_10m) AS INT) AS wind_direction_10m,
    try_cast(trunc(relative_humidity_2m) AS INT) AS relative_humidity_2m,
    pressure_msl, try_cast(trunc(cloud_cover) AS INT) AS cloud_cover"""

HOURLY_RECORDS = f"""
WITH {HOURS_CTE}
SELECT city AS city_name, observation_time, ingestion_timestamp AS ingestion_time,
    {_TYPED_MEASURES}, doc_id AS source_doc_id
FROM hours WHERE complete
"""

SOIL_RECORDS = f"""
WITH {HOURS_CTE}
SELECT doc_id AS source_doc_id, hour_index, city AS city_name, observation_time,
    ingestion_timestamp AS ingestion_time, soil_temperature_0_to_7cm, soil_moisture_0_to_7cm
FROM hours WHERE has_soil
"""

FLATTEN_FOR_ANALYSIS = f"""
WITH {HOURS_CTE}
SELECT doc_id, hour_index, city, doc_timestamp, observation_time AS forecast_time,
    temperature_2m AS temperature, precipitation, relative_humidity_2m AS humidity,
    wind_speed_10m AS wind_speed
FROM hours
"""

FIRST_HOURS = f"""
WITH {HOURS_CTE}
SELECT doc_id, hour_index, city, time_text, temperature_2m AS temperature, precipitation,
    wind_speed_10m AS wind_speed
FROM positions WHERE hour_index < 3
"""

PROJECT_DOCUMENTS = f"""
SELECT doc_id AS source_doc_id, city AS city_name, ingestion_timestamp AS ingestion_time,
    len(payload.hourly.time)::INT AS n_observation_time,
    {", ".join(f"len(payload.hourly.{name})::INT AS n_{name}" for name in MEASURES)}
FROM raw_weather
"""

EXPLODE_HOURLY_ARRAYS = f"""
WITH {HOURS_CTE}
SELECT doc_id AS source_doc_id, hour_index, time_text, {MEASURE_LIST} FROM positions WHERE complete
"""

PARSE_OBSERVATION_TIMES = f"""
WITH {HOURS_CTE}
SELECT doc_id AS source_doc_id, hour_index, observation_time FROM positions WHERE complete
"""

DROP_INVALID_TIMES = f"""
WITH {HOURS_CTE}
SELECT doc_id AS source_doc_id, hour_index, observation_time FROM hours WHERE complete
"""

CAST_MEASURES = f"""
WITH {HOURS_CTE}
SELECT doc_id AS source_doc_id, hour_index, {_TYPED_MEASURES} FROM hours WHERE complete
"""

CAST_TO_WAREHOUSE_DECIMALS = f"""
WITH {RECORDS_CTE}
SELECT source_doc_id, hour_index, {MEASURE_LIST} FROM records
"""
