"""DuckDB reference queries for the weather ingestion jobs and data checks."""

from gaugeline.plans.standard_sql import (
    DATE,
    HOUR_MINUTE,
    NOW,
    bucket,
    decimal,
    flag_anomalies,
)

_OFFSET_TIME = (
    f"{DATE} {HOUR_MINUTE}:[0-5][0-9][.][0-9]{{3}} [+-]([01][0-9]|2[0-3])[0-5][0-9]"
)
_LOCAL_TIME = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} ([01]?[0-9]|2[0-3]):[0-5][0-9]"

_OFFSET = f"""
offset_rows AS (
    SELECT row_id, site, coalesce(nullif(raw.precip_type, ''), 'none') AS precip_type,
        CASE WHEN regexp_full_match(formatted_date, '{_OFFSET_TIME}')
                AND NOT starts_with(formatted_date, '0000')
            THEN try_cast(formatted_date[1:19] AS TIMESTAMP)
                - to_hours(try_cast(formatted_date[25:27] AS INT))
                - to_minutes(try_cast(formatted_date[25] || formatted_date[28:29] AS INT))
        END AS point_time,
        {decimal("raw.temperature_c")} AS temperature_c, {decimal("raw.humidity")} AS humidity,
        {decimal("raw.wind_speed_kmh")} AS wind_speed_kmh,
        {decimal("raw.pressure_mb")} AS pressure_mb
    FROM weather_offset_rows AS raw
),
offset_good AS (SELECT * FROM offset_rows WHERE COLUMNS(*) IS NOT NULL),
offset_points AS (
    SELECT * EXCLUDE (row_id) FROM offset_good
    QUALIFY row_id = max(row_id) OVER (PARTITION BY site, precip_type, point_time)
)"""

_LOCAL = f"""
local_rows AS (
    SELECT row_id, site, coalesce(nullif(raw.weather, ''), 'none') AS weather,
        CASE WHEN regexp_full_match(date_time, '{_LOCAL_TIME}') AND NOT contains(date_time, '/0000')
            THEN try_strptime(date_time, '%m/%d/%Y %H:%M') END AS point_time,
        {decimal("raw.temp_c")} AS temp_c, {decimal("raw.humidity_pct")} AS humidity_pct,
        {decimal("raw.wind_speed_kmh")} AS wind_speed_kmh,
        {decimal("raw.pressure_kpa")} AS pressure_kpa
    FROM weather_local_rows AS raw
),
local_good AS (SELECT * FROM local_rows WHERE COLUMNS(*) IS NOT NULL),
local_points AS (
    SELECT * EXCLUDE (row_id) FROM local_good
    QUALIFY row_id = max(row_id) OVER (PARTITION BY site, weather, point_time)
)"""

WEATHER_OFFSET_INGEST = f"WITH {_OFFSET} SELECT * FROM offset_points"

WEATHER_LOCAL_INGEST = f"WITH {_LOCAL} SELECT * FROM local_points"

WEATHER_BUCKET_LOAD = f"""
WITH {_OFFSET}, {_LOCAL}
SELECT 'offset_weather' AS measurement, site, precip_type, NULL AS weather, point_time,
    unnest(['temperature_c', 'humidity', 'wind_speed_kmh', 'pressure_mb']) AS field_name,
    unnest([temperature_c, humidity, wind_speed_kmh, pressure_mb]) AS field_value
FROM offset_points
UNION ALL
SELECT 'local_weather', site, NULL, weather, point_time,
    unnest(['temp_c', 'humidity_pct', 'wind_speed_kmh', 'pressure_kpa']),
    unnest([temp_c, humidity_pct, wind_speed_kmh, pressure_kpa])
FROM local_points
"""

WEATHER_INGEST_RECONCILE = f"""
WITH {_OFFSET},
per_point AS (
    SELECT site, precip_type, point_time, count(*) AS row_count,
        count(DISTINCT (temperature_c, humidity, wind_speed_kmh, pressure_mb)) AS variants
    FROM offset_good GROUP BY ALL
),
sites AS (SELECT site, count(*) AS source_rows FROM offset_rows GROUP BY site)
SELECT site, source_rows, (source_rows - coalesce(sum(row_count), 0))::BIGINT AS bad_rows,
    coalesce(sum(row_count - 1), 0)::BIGINT AS duplicate_rows, count(row_count) AS stored_points,
    count(*) FILTER (variants > 1) AS conflicting_points
FROM sites LEFT JOIN per_point USING (site) GROUP BY site, source_rows
"""

WEATHER_RETENTION_FIT = f"""
WITH {_OFFSET}, {_LOCAL},
timed AS (
    SELECT 'offset_weather' AS measurement, site, point_time FROM offset_rows
    UNION ALL
    SELECT 'local_weather', site, point_time FROM local_rows
)
SELECT measurement, site, count(*) AS row_count, min(point_time) AS first_time,
    max(point_time) AS last_time, ({NOW}::DATE - last_time::DATE)::INT AS age_days,
    count(*) FILTER (point_time >= {NOW} - INTERVAL 30 DAY) AS retained_rows,
    retained_rows > 0 AS fits_retention
FROM timed WHERE point_time IS NOT NULL GROUP BY measurement, site
"""

WEATHER_SUITABILITY_CHECK = f"""
WITH {_LOCAL}, judged AS ({flag_anomalies("local_points", "site, weather", "temp_c")})
SELECT site, weather, {bucket("point_time", 3600)} + INTERVAL 1 HOUR AS window_time,
    avg(temp_c) AS mean_temp_c, count(*) FILTER (is_anomaly) AS anomaly_count
FROM judged GROUP BY ALL
"""
