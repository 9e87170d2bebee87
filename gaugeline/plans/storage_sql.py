"""DuckDB reference queries for the climate store jobs."""

from gaugeline.plans import climate_sql
from gaugeline.plans.standard_sql import (
    CLIMATE,
    DATE,
    HOUR_MINUTE,
    IN_SPAN,
    NOW,
    VIEWS,
    bucket,
    decimal,
    parse_timestamp,
)

_LINE_TIME = f"{DATE}T{HOUR_MINUTE}(:[0-5][0-9]([.][0-9]{{3}})?)?"
_DAY_END = f"{bucket('point_time', 86400)} + INTERVAL 1 DAY"
_CUTOFF = f"{NOW} - INTERVAL 30 DAY"

_FILES = rf"""
split AS (
    SELECT *, [regexp_replace(c, '^"(.*)"$', '\1') FOR c IN string_split(line_text, ',')] AS cells
    FROM climate_lines
),
lines AS (
    SELECT *, {parse_timestamp("cells[1]", _LINE_TIME)} AS line_time,
        {decimal("cells[2]")} AS temperature_c, {decimal("cells[3]")} AS precipitation_mm,
        min(line_no) FILTER (cells[1] = 'time') OVER (PARTITION BY file_id) AS header_line,
        line_no > header_line AND line_text <> '' AS is_data,
        is_data AND (len(cells) <> 3 OR line_time IS NULL OR temperature_c IS NULL
            OR precipitation_mm IS NULL) AS is_bad
    FROM split
),
loaded AS (
    SELECT 'climate' AS measurement, station, {bucket("line_time", 1)} AS point_time,
        temperature_c, precipitation_mm
    FROM lines WHERE is_data AND file_id NOT IN (SELECT file_id FROM lines WHERE is_bad)
    QUALIFY row_number() OVER (
        PARTITION BY station, point_time ORDER BY file_id DESC, line_no DESC
    ) = 1
)"""

CLIMATE_FILE_AUDIT = f"""
WITH {_FILES}
SELECT file_id,
    CASE WHEN header_line IS NULL THEN 'no_header' WHEN bool_or(is_bad) THEN 'bad_lines'
        ELSE 'ok' END AS status,
    header_line, count(*) FILTER (is_data) AS data_lines, count(*) FILTER (is_bad) AS bad_lines,
    min(line_no) FILTER (is_bad) AS first_bad_line
FROM lines GROUP BY file_id, header_line
"""

CLIMATE_CSV_INGEST = f"WITH {_FILES} SELECT * FROM loaded"

CLIMATE_REFRESH_UPSERT = f"""
WITH {CLIMATE}, {_FILES}
SELECT measurement, station, point_time,
    coalesce(loaded.temperature_c, points.temperature_c) AS temperature_c,
    coalesce(loaded.precipitation_mm, points.precipitation_mm) AS precipitation_mm,
    CASE WHEN last_write_id IS NULL THEN 'inserted' WHEN loaded.temperature_c IS NULL THEN 'kept'
        ELSE 'overwritten' END AS outcome
FROM points FULL JOIN loaded USING (measurement, station, point_time)
"""

CLIMATE_SERIES_RECORDS = f"""
WITH {CLIMATE}
SELECT measurement, station, field_name, point_time, value AS field_value, write_count FROM records
"""

RETENTION_EXPIRY = f"""
WITH {CLIMATE}
SELECT measurement, station, count(*) FILTER (point_time >= {_CUTOFF}) AS kept_points,
    count(*) FILTER (point_time < {_CUTOFF}) AS expired_points,
    min(point_time) FILTER (point_time >= {_CUTOFF}) AS oldest_kept
FROM points GROUP BY ALL
"""

_BACKFILLED = f"""{CLIMATE},
backfilled AS (
    SELECT station, field_name, least({_DAY_END}, {NOW}) AS window_time, avg(value) AS mean_value
    FROM readings WHERE {IN_SPAN} AND window_time >= {_CUTOFF} GROUP BY ALL
)"""

DAILY_DOWNSAMPLE_BACKFILL = f"WITH {_BACKFILLED} SELECT * FROM backfilled"

DASHBOARD_RECENT_DAILY_MEANS = f"""
WITH {_BACKFILLED}, {VIEWS}
SELECT view_id, station, window_time, mean_value AS mean_temperature_c
FROM backfilled JOIN views
    ON window_time >= range_stop - INTERVAL 31 DAY AND window_time < range_stop
WHERE field_name = 'temperature_c'
"""

_TASK_MEANS = f"""{CLIMATE},
seen_by_task AS (
    SELECT station, field_name, point_time, {_DAY_END} AS window_time,
        arg_max(value, write_id) AS value
    FROM field_writes WHERE measurement = 'climate' AND written_at < window_time GROUP BY ALL
),
task_means AS (
    SELECT station, field_name, window_time, avg(value) AS mean_value FROM seen_by_task GROUP BY ALL
)"""

DAILY_DOWNSAMPLE_TASK = f"""
WITH {_TASK_MEANS}
SELECT * FROM task_means WHERE window_time BETWEEN '2026-08-06' AND '2026-08-12'
"""

DOWNSAMPLE_HANDOVER = f"""
WITH {_TASK_MEANS},
seen_by_backfill AS (
    SELECT station, field_name, point_time, {_DAY_END} AS window_time,
        arg_max(value, write_id) AS value
    FROM field_writes WHERE measurement = 'climate' AND written_at < '2026-08-05 14:20:00'
    GROUP BY ALL
)
SELECT station, field_name, window_time, avg(value) AS mean_value FROM seen_by_backfill
WHERE window_time BETWEEN '2026-07-13' AND '2026-08-05' GROUP BY ALL
UNION ALL
SELECT * FROM task_means WHERE window_time BETWEEN '2026-08-06' AND '2026-08-12'
"""

DASHBOARD_FROM_STORE = f"""
WITH {CLIMATE}, {VIEWS}
SELECT view_id, station, split_part(field_name, '_', 1) AS panel, window_time AS panel_time,
    mean_value AS panel_value
FROM ({climate_sql.DASHBOARD_WINDOW_MEANS})
UNION ALL
SELECT view_id, station, 'anomalies', range_stop, anomaly_count
FROM ({climate_sql.DASHBOARD_ANOMALY_COUNT}) JOIN views USING (view_id)
UNION ALL
SELECT view_id, station, 'latest', max(point_time), arg_max(value, point_time)
FROM readings JOIN views ON point_time >= range_stop - INTERVAL 6 HOUR AND point_time < range_stop
WHERE field_name = 'temperature_c' GROUP BY view_id, station
UNION ALL
SELECT view_id, station, 'daily', window_time, mean_temperature_c
FROM ({DASHBOARD_RECENT_DAILY_MEANS})
"""

DOWNSAMPLE_LATE_REPAIR = f"""
WITH {_TASK_MEANS},
repaired AS (
    SELECT station, field_name, {_DAY_END} AS window_time, avg(value) AS repaired_mean,
        count(*) FILTER (written_at >= {_DAY_END}) AS late_readings
    FROM readings WHERE point_time >= '2026-07-13' AND point_time < '2026-08-12' GROUP BY ALL
)
SELECT station, field_name, window_time, mean_value AS stored_mean, repaired_mean, late_readings
FROM repaired LEFT JOIN task_means USING (station, field_name, window_time)
WHERE late_readings > 0
"""

CLIMATE_ROLLUP_TIERS = f"""
WITH {CLIMATE}
SELECT station, field_name, tier, date_trunc(tier, point_time)::TIMESTAMP AS period_start,
    count(*) AS reading_count, avg(value) AS mean_value, min(value) AS min_value,
    max(value) AS max_value
FROM (SELECT *, unnest(['day', 'month', 'year']) AS tier FROM readings WHERE {IN_SPAN})
GROUP BY ALL
"""

# Expected result of parsing the line protocol export.
POINTS_WITH_A_FIELD = f"""
WITH {CLIMATE}
SELECT measurement, station, epoch(point_time)::BIGINT, temperature_c, precipitation_mm
FROM points WHERE coalesce(temperature_c, precipitation_mm) IS NOT NULL
"""
