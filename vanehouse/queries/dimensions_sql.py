"""SQL equivalents of the queries in ``queries.dimensions``."""

# Insert-only merge of ``offered`` into ``stored``, deduplicated by name in ``preference`` order.
_MERGE_CITIES_SQL = """
typed AS (
    SELECT preference, city_name, try_cast(latitude::VARCHAR AS DECIMAL(8, 5)) AS latitude,
        try_cast(longitude::VARCHAR AS DECIMAL(8, 5)) AS longitude, region
    FROM offered
),
winners AS (
    SELECT * FROM typed
    WHERE length(city_name) <= 100 AND coalesce(length(region), 0) <= 100
        AND latitude IS NOT NULL AND longitude IS NOT NULL
        AND city_name NOT IN (SELECT city_name FROM stored)
    QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY preference) = 1
),
merged AS (
    SELECT *, false AS is_new FROM stored
    UNION ALL
    SELECT (SELECT greatest(max(city_id), 0) FROM stored)
            + row_number() OVER (ORDER BY preference, city_name),
        city_name, latitude, longitude, region, true
    FROM winners
)"""

INIT_WAREHOUSE = f"""
WITH stored AS (SELECT * FROM dim_cities WHERE false),
offered AS (SELECT *, entry_id AS preference FROM city_candidates), {_MERGE_CITIES_SQL}
SELECT * EXCLUDE (is_new) FROM merged
"""

SEED_CITIES = f"""
WITH stored AS (SELECT * FROM dim_cities),
offered AS (SELECT *, entry_id AS preference FROM city_candidates), {_MERGE_CITIES_SQL}
SELECT * FROM merged
"""

REGISTER_LOCATIONS = f"""
WITH stored AS (SELECT * FROM dim_cities),
offered AS (
    SELECT *, city AS city_name, 'Occitanie' AS region, [latitude, longitude] AS preference
    FROM locations
), {_MERGE_CITIES_SQL}
SELECT * FROM merged
"""

APPLY_DEFAULTS = """
SELECT * FROM city_candidates
UNION ALL
SELECT NULL, city, latitude, longitude, 'Occitanie' FROM locations
"""

DIMENSION_READY = "SELECT count(*) AS n_cities FROM dim_cities"

SEED_WATERMARK = """
WITH jobs AS (
    SELECT job_name, false AS is_new,
        coalesce(last_processed_timestamp, TIMESTAMP '2000-01-01') AS current_mark
    FROM etl_watermark WHERE job_name IS NOT NULL
    UNION ALL
    SELECT 'spark_weather_transform', true, TIMESTAMP '2000-01-01'
    WHERE NOT EXISTS (FROM etl_watermark WHERE job_name = 'spark_weather_transform')
)
SELECT *,
    (SELECT count(*) FROM raw_weather WHERE ingestion_timestamp > current_mark) AS new_documents,
    (SELECT count(*) FROM raw_weather WHERE ingestion_timestamp <= current_mark
        AND ingestion_timestamp > current_mark - INTERVAL 1 HOUR) AS lookback_documents,
    greatest(current_mark, (SELECT max(ingestion_timestamp) FROM raw_weather)) AS next_mark
FROM jobs
"""
