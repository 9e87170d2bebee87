"""DuckDB reference queries that compute the streaming jobs' final results over full tables."""

from gaugeline.plans.standard_sql import CLIMATE, MESSAGES, NOW, WEB, bucket

# No window is emitted until the backlog has been read, so no messages are dropped as late.
TRAFFIC_STREAM_WINDOW_TOTALS = f"""
WITH {MESSAGES}
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, atd_device_id,
    sum(volume)::BIGINT AS window_total_volume
FROM good WHERE window_end <= (SELECT max(read_date) - INTERVAL 10 SECOND FROM good) GROUP BY ALL
"""

TRAFFIC_STREAM_DECODE = f"""
WITH {MESSAGES}
SELECT msg_id, is_good, if(is_good, atd_device_id, NULL) AS atd_device_id,
    if(is_good, read_date, NULL) AS read_date, if(is_good, volume, NULL) AS volume
FROM decoded
"""

TRAFFIC_STREAM_LATE_DATA = f"""
WITH {MESSAGES},
judged AS (
    SELECT *, (
        max(read_date) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            >= window_start + INTERVAL 910 SECOND
    ) IS TRUE AS is_late
    FROM good
)
SELECT window_start, atd_device_id, count(*) FILTER (NOT is_late) AS on_time_messages,
    sum(if(is_late, 0, volume))::BIGINT AS on_time_volume,
    count(*) FILTER (is_late) AS late_messages, sum(if(is_late, volume, 0))::BIGINT AS late_volume
FROM judged GROUP BY ALL
"""

TRAFFIC_STREAM_DEDUP_TOTALS = f"""
WITH {MESSAGES},
counted AS (
    SELECT * FROM good
    QUALIFY record_id IS NULL
        OR row_number() OVER (PARTITION BY atd_device_id, read_date, volume, record_id) = 1
)
SELECT window_start, atd_device_id, count(*) AS record_count,
    sum(volume)::BIGINT AS window_total_volume
FROM counted GROUP BY ALL
"""

TRAFFIC_STREAM_SLIDING_TOTALS = f"""
WITH {MESSAGES},
spread AS (SELECT *, window_start - to_minutes(unnest([0, 15, 30, 45])) AS hour_start FROM good)
SELECT hour_start AS window_start, hour_start + INTERVAL 1 HOUR AS window_end, atd_device_id,
    sum(volume)::BIGINT AS window_total_volume
FROM spread GROUP BY ALL
"""

TRAFFIC_STREAM_SENSOR_SESSIONS = f"""
WITH {MESSAGES},
marked AS (
    SELECT *, (
        read_date <= lag(read_date) OVER (PARTITION BY atd_device_id ORDER BY read_date)
            + INTERVAL 20 MINUTE
    ) IS NOT TRUE AS begins
    FROM good
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY atd_device_id ORDER BY read_date) AS spell
    FROM marked
)
SELECT atd_device_id, min(read_date) AS first_read, max(read_date) AS last_read,
    count(*) AS message_count, sum(volume)::BIGINT AS total_volume
FROM numbered GROUP BY atd_device_id, spell
"""

CLIMATE_STREAM_UPSERT = f"WITH {CLIMATE} SELECT * FROM points"

CLIMATE_STREAM_DOWNSAMPLE = f"""
WITH {CLIMATE}
SELECT station, field_name, {bucket("point_time", 86400)} + INTERVAL 1 DAY AS window_time,
    count(*) AS reading_count, avg(value) AS mean_value
FROM readings GROUP BY ALL
"""

CLIMATE_STREAM_LATEST = f"""
WITH {CLIMATE}
SELECT measurement, station, field_name, point_time, value AS field_value
FROM records WHERE point_time < {NOW}
QUALIFY point_time = max(point_time) OVER (PARTITION BY measurement, station, field_name)
"""

CLIMATE_STREAM_ALERTS = f"""
WITH {CLIMATE},
written AS (
    SELECT * FROM field_writes WHERE measurement = 'climate' AND field_name = 'temperature_c'
),
history AS (
    SELECT station, point_time, arg_max(value, write_id) AS value
    FROM written WHERE written_at < '2026-08-06' GROUP BY ALL
),
baselines AS (
    SELECT station, avg(value) AS mean, stddev_samp(value) AS stddev
    FROM history GROUP BY station HAVING min(value) < max(value)
)
SELECT write_id, station, point_time, temperature_c, (value - mean) / stddev AS z_score
FROM written JOIN baselines USING (station)
WHERE written_at >= '2026-08-06' AND round(abs(z_score), 11) > 2
"""

WEB_STREAM_IN_DEGREE = f"""
WITH {WEB}
SELECT dst AS page_id, count(DISTINCT src) AS in_degree, min(file_id) AS first_file_id
FROM links GROUP BY dst
"""
