"""SQL equivalents of the queries in ``queries.forecasts``."""

from vanehouse.operators.versions import DRIFT_MEASURES
from vanehouse.queries.shared_sql import (
    FACT_KEY,
    MEASURE_LIST,
    LATEST_FORECAST_CTE,
    PENDING_STAGING_ROWS,
)

_VERSION_COLUMNS = f"{FACT_KEY}, {MEASURE_LIST}, source_doc_id"

FACTS_WITH_CITY = f"""
SELECT id, city_id, city_name, region, latitude, longitude, observation_time, ingestion_time,
    {MEASURE_LIST}
FROM fact_weather_hourly JOIN dim_cities USING (city_id)
"""

UPSERT_LATEST_FORECAST = f"""
WITH {LATEST_FORECAST_CTE},
candidates AS (
    SELECT {_VERSION_COLUMNS} FROM ({PENDING_STAGING_ROWS}) JOIN dim_cities USING (city_name)
    QUALIFY row_number() OVER (
        PARTITION BY city_id, observation_time ORDER BY ingestion_time DESC, id) = 1
),
changes AS (
    SELECT candidates.*, CASE WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind
    FROM candidates LEFT JOIN newest USING (city_id, observation_time)
    WHERE id IS NULL OR candidates.ingestion_time > newest.ingestion_time
)
SELECT * FROM changes
UNION ALL
SELECT {_VERSION_COLUMNS}, 'kept' FROM newest ANTI JOIN changes USING (city_id, observation_time)
"""

STREAM_LATEST_FORECAST = f"""
SELECT {FACT_KEY}, id AS staging_id, {MEASURE_LIST}
FROM fact_weather_hourly_staging JOIN dim_cities USING (city_name)
QUALIFY row_number() OVER (
    PARTITION BY city_id, observation_time ORDER BY ingestion_time DESC, id) = 1
"""

FORECAST_AS_OF = f"""
WITH moments AS (
    SELECT hours_back,
        (SELECT max(ingestion_time) FROM fact_weather_hourly) - to_hours(hours_back) AS as_of
    FROM (VALUES (24), (72)) AS wanted (hours_back)
)
SELECT hours_back, as_of, {FACT_KEY}, count(*) OVER known AS n_versions, {MEASURE_LIST}
FROM moments JOIN fact_weather_hourly ON ingestion_time <= as_of WHERE city_id IS NOT NULL
WINDOW known AS (PARTITION BY hours_back, city_id, observation_time)
QUALIFY ingestion_time = max(ingestion_time) OVER known
"""

FORECAST_CHANGE_HISTORY = f"""
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY city_id, observation_time ORDER BY ingestion_time)
        - row_number() OVER (
            PARTITION BY city_id, observation_time, {MEASURE_LIST} ORDER BY ingestion_time)
        AS island
    FROM fact_weather_hourly WHERE city_id IS NOT NULL
),
periods AS (
    SELECT city_id, observation_time, island, {MEASURE_LIST},
        min(ingestion_time) AS valid_from, count(*) AS n_fetches
    FROM islands GROUP BY ALL
)
SELECT city_id, observation_time, valid_from, lead(valid_from) OVER history AS valid_to, n_fetches,
    {MEASURE_LIST}, temperature_2m - lag(temperature_2m) OVER history AS temperature_change
FROM periods WINDOW history AS (PARTITION BY city_id, observation_time ORDER BY valid_from)
"""

FORECAST_DRIFT = f"""
WITH {LATEST_FORECAST_CTE},
pairs AS (
    SELECT unnest({list(DRIFT_MEASURES)}) AS measure_name,
        ((epoch_us(newest.ingestion_time) - epoch_us(early.ingestion_time)) // 86400000000)::INT
            AS age_days,
        unnest([{", ".join(f"early.{name}::DOUBLE - newest.{name}::DOUBLE" for name in DRIFT_MEASURES)}])
            AS miss
    FROM fact_weather_hourly AS early JOIN newest USING (city_id, observation_time)
    WHERE early.ingestion_time < newest.ingestion_time
)
SELECT measure_name, age_days, count(*) AS n_pairs, avg(miss) AS bias,
    avg(abs(miss)) AS mean_abs_error, sqrt(avg(miss * miss)) AS rms_error
FROM pairs WHERE miss IS NOT NULL GROUP BY ALL
"""

DAILY_CITY_WEATHER = f"""
WITH {LATEST_FORECAST_CTE}
SELECT city_name, forecast_date, count(*) AS n_hours, min(temperature_2m) AS min_temperature,
    max(temperature_2m) AS max_temperature,
    round(sum(temperature_2m) * 1000000 / count(temperature_2m)) / 1e6 AS mean_temperature,
    sum(precipitation)::DECIMAL(20, 2) AS precipitation_sum, max(wind_speed_10m) AS max_wind_speed
FROM newest JOIN dim_cities USING (city_id) GROUP BY ALL
"""

REGION_DAILY_ROLLUP = f"""
WITH {LATEST_FORECAST_CTE}
SELECT CASE grouping(region, forecast_date) WHEN 0 THEN 'day' WHEN 1 THEN 'region' ELSE 'total' END
        AS grain,
    region, forecast_date, count(DISTINCT city_id) AS n_cities, count(*) AS n_hours,
    avg(temperature_2m) AS mean_temperature, avg(precipitation) AS mean_precipitation,
    max(wind_speed_10m) AS max_wind_speed
FROM newest JOIN dim_cities USING (city_id)
GROUP BY ROLLUP (region, forecast_date) HAVING count(*) > 0
"""

DAILY_EXTREME_CITIES = f"""
WITH {LATEST_FORECAST_CTE},
figures AS (
    SELECT forecast_date, city_id,
        unnest(['warmest', 'coldest', 'wettest', 'windiest']) AS category,
        unnest([max(temperature_2m), min(temperature_2m), sum(precipitation), max(wind_speed_10m)])
            AS figure
    FROM newest GROUP BY forecast_date, city_id
)
SELECT forecast_date, category,
    (row_number() OVER (PARTITION BY forecast_date, category
        ORDER BY CASE category WHEN 'coldest' THEN figure ELSE -figure END, city_id))::INT AS place,
    city_id, city_name, figure::DECIMAL(20, 2) AS figure
FROM figures JOIN dim_cities USING (city_id) WHERE figure IS NOT NULL QUALIFY place <= 3
"""

ROLLING_CITY_WEATHER = f"""
WITH {LATEST_FORECAST_CTE}
SELECT city_id, now.observation_time, count(*) AS n_hours,
    sum(past.precipitation)::DECIMAL(20, 2) AS precipitation_sum,
    round(sum(past.temperature_2m) * 1000000 / count(past.temperature_2m)) / 1e6 AS mean_temperature
FROM newest AS now JOIN newest AS past USING (city_id)
WHERE past.observation_time <= now.observation_time
    AND past.observation_time > now.observation_time - INTERVAL 24 HOUR
GROUP BY ALL
"""

FILL_HOURLY_GAPS = f"""
WITH {LATEST_FORECAST_CTE},
known AS (
    SELECT city_id, observation_time AS t0, temperature_2m AS y0,
        lead(observation_time) OVER city AS t1, lead(temperature_2m) OVER city AS y1
    FROM newest WHERE temperature_2m IS NOT NULL
    WINDOW city AS (PARTITION BY city_id ORDER BY observation_time)
),
bridged AS (
    SELECT *, unnest(range(date_trunc('hour', t0) + INTERVAL 1 HOUR, t1, INTERVAL 1 HOUR)) AS t
    FROM known WHERE t1 <= t0 + INTERVAL 12 HOUR
)
SELECT city_id, t0 AS observation_time, y0::DOUBLE AS temperature, false AS interpolated FROM known
UNION ALL
SELECT city_id, t,
    round(y0 * 1000000 + (y1 - y0) * 1000000 * epoch(t - t0) / epoch(t1 - t0)) / 1e6, true
FROM bridged
"""

WIND_ROSE = f"""
WITH {LATEST_FORECAST_CTE}
SELECT city_id,
    CASE WHEN wind_direction_10m < 23 OR wind_direction_10m > 337 THEN 'N'
        ELSE ['NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][(wind_direction_10m - 23) // 45 + 1] END
        AS sector,
    count(*) AS n_hours, count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS hour_share,
    avg(wind_speed_10m) AS mean_speed, max(wind_speed_10m) AS max_speed
FROM newest WHERE wind_speed_10m IS NOT NULL AND wind_direction_10m BETWEEN 0 AND 360
GROUP BY city_id, sector
"""

TEMPERATURE_TRENDS = f"""
WITH {LATEST_FORECAST_CTE},
points AS (
    SELECT city_id, temperature_2m::DOUBLE AS y,
        epoch(observation_time - min(observation_time) OVER (PARTITION BY city_id)) / 86400 AS x
    FROM newest WHERE temperature_2m IS NOT NULL
)
SELECT city_id, count(*) AS n_hours, regr_slope(y, x) AS slope_per_day,
    regr_intercept(y, x) AS start_temperature, avg(y) AS mean_temperature
FROM points GROUP BY city_id HAVING count(*) >= 2
"""

RAIN_SYSTEMS = f"""
WITH RECURSIVE {LATEST_FORECAST_CTE},
wet AS (
    SELECT struct_pack(forecast_date, city_id) AS node, radians(latitude) AS north,
        radians(longitude) AS east, sum(precipitation)::DECIMAL(20, 2) AS precipitation_sum
    FROM newest JOIN dim_cities USING (city_id) GROUP BY ALL HAVING sum(precipitation) >= 5
),
links AS (
    SELECT a.node, b.node AS neighbour
    FROM wet AS a JOIN wet AS b ON a.node.forecast_date = b.node.forecast_date
    WHERE sin((a.north - b.north) / 2) ^ 2
        + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2 <= sin(25 / 6371 / 2) ^ 2
    UNION
    SELECT a.node, b.node FROM wet AS a JOIN wet AS b ON a.node.city_id = b.node.city_id
    WHERE abs(a.node.forecast_date - b.node.forecast_date) = 1
),
reached AS (
    SELECT node, node AS member FROM wet
    UNION
    SELECT reached.node, neighbour FROM reached JOIN links ON member = links.node
)
SELECT node.city_id, node.forecast_date, precipitation_sum,
    min(member).forecast_date AS origin_date, min(member).city_id AS origin_city_id,
    count(*) AS system_size
FROM wet JOIN reached USING (node) GROUP BY ALL
"""
