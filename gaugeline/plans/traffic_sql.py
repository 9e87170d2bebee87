"""DuckDB reference queries for the batch traffic jobs."""

from gaugeline.operators.telemetry import PAYLOAD_FIELDS
from gaugeline.plans.standard_sql import (
    MESSAGES,
    bucket,
    decimal,
    integer,
    iso_time,
    flag_anomalies,
)

_COUNTS = f"""
typed AS (
    SELECT *, {iso_time("read_date")} AS read_time, {integer("volume")} AS vehicles,
        {decimal("speed_average")} AS speed
    FROM traffic_counts
),
counts AS (
    SELECT *, {bucket("read_time", 900)} AS window_start, read_time::DATE AS read_day FROM typed
    WHERE atd_device_id <> '' AND read_time IS NOT NULL AND vehicles IS NOT NULL
),
totals AS (
    SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, atd_device_id,
        sum(vehicles)::BIGINT AS window_total_volume, count(*) AS row_count
    FROM counts GROUP BY ALL
)"""

TRAFFIC_BATCH_WINDOW_TOTALS = f"WITH {_COUNTS} SELECT * FROM totals"

TRAFFIC_CSV_TO_WINDOW_TOTALS = f"""
WITH {_COUNTS},
published AS (
    SELECT * FROM counts
    WHERE {integer("bin_duration")} IS NOT NULL
        AND (speed IS NOT NULL OR coalesce(speed_average, '') = '')
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, atd_device_id,
    sum(vehicles)::BIGINT AS window_total_volume
FROM published WHERE window_end <= (SELECT max(read_time) FROM published) - INTERVAL 10 SECOND
GROUP BY ALL
"""

TRAFFIC_RECORDS_UPSERT = f"""
WITH {_COUNTS}
SELECT record_id, arg_max(atd_device_id, row_id) AS atd_device_id,
    arg_max(read_time, row_id) AS read_time, arg_max(vehicles, row_id) AS volume,
    max(row_id) AS last_row_id, count(*) AS version_count,
    count(DISTINCT vehicles) > 1 AS was_revised
FROM counts WHERE record_id <> '' GROUP BY record_id
"""

TRAFFIC_TURNING_MOVEMENTS = f"""
WITH {_COUNTS}
SELECT atd_device_id, read_day, coalesce(direction, '') AS direction,
    coalesce(movement, '') AS movement, sum(vehicles)::BIGINT AS total_volume,
    sum(if(lower(heavy_vehicle) = 'true', vehicles, 0))::BIGINT AS heavy_volume,
    sum(vehicles * speed) FILTER (vehicles > 0)
        / sum(vehicles) FILTER (vehicles > 0 AND speed IS NOT NULL) AS mean_speed
FROM counts GROUP BY ALL
"""

TRAFFIC_PEAK_HOUR = f"""
WITH {_COUNTS},
days AS (
    SELECT atd_device_id, read_day, sum(vehicles)::BIGINT AS day_volume FROM counts GROUP BY ALL
),
candidates AS (SELECT *, read_day + to_minutes(15 * unnest(range(93))) AS peak_start FROM days)
SELECT c.atd_device_id, c.read_day, peak_start,
    coalesce(sum(window_total_volume), 0)::BIGINT AS peak_volume, day_volume
FROM candidates AS c LEFT JOIN totals AS t
    ON t.atd_device_id = c.atd_device_id AND window_start::DATE = read_day
    AND window_start >= peak_start AND window_start < peak_start + INTERVAL 1 HOUR
GROUP BY c.atd_device_id, c.read_day, peak_start, day_volume
QUALIFY row_number() OVER (
    PARTITION BY c.atd_device_id, c.read_day ORDER BY peak_volume DESC, peak_start
) = 1
"""

TRAFFIC_VOLUME_ANOMALIES = f"""
WITH {_COUNTS},
judged AS ({flag_anomalies("totals", "atd_device_id, hour(window_start)", "window_total_volume")})
SELECT atd_device_id, window_start, window_total_volume, mean AS baseline_mean,
    (window_total_volume - mean) / stddev AS z_score
FROM judged WHERE is_anomaly
"""

TRAFFIC_WINDOW_ALIGNMENT = f"""
WITH {_COUNTS},
sized AS (
    SELECT atd_device_id, read_time, unnest([10, 15]) AS window_minutes
    FROM typed WHERE atd_device_id <> '' AND read_time IS NOT NULL
),
filled AS (
    SELECT atd_device_id, window_minutes, {bucket("read_time", "(60 * window_minutes)")} AS start,
        count(DISTINCT read_time) AS bins
    FROM sized GROUP BY ALL
)
SELECT atd_device_id, window_minutes,
    date_diff('minute', min(start), max(start)) // window_minutes + 1 AS window_count,
    window_count - count(*) AS empty_windows, count(*) FILTER (bins > 1) AS crowded_windows,
    empty_windows / window_count AS empty_share
FROM filled GROUP BY atd_device_id, window_minutes
"""

TRAFFIC_COVERAGE_PROFILE = f"""
WITH {_COUNTS},
labelled AS (SELECT *, coalesce(read_time::DATE::VARCHAR, 'undated') AS day_label FROM typed)
SELECT coalesce(day_label, 'all') AS period_label, count(*) AS row_count,
    count(DISTINCT nullif(record_id, '')) AS record_count,
    count(DISTINCT nullif(atd_device_id, '')) AS sensor_count,
    min(read_time) AS first_read, max(read_time) AS last_read
FROM labelled GROUP BY ROLLUP (day_label)
"""

TRAFFIC_EARLIEST_ROWS = f"""
WITH {_COUNTS}
SELECT row_number() OVER (ORDER BY read_date, row_id) AS replay_no, row_id, record_id,
    atd_device_id, read_date, volume
FROM typed WHERE read_time IS NOT NULL QUALIFY replay_no <= 450
"""

TRAFFIC_MOST_RECENT_ROWS = f"""
WITH {_COUNTS}
SELECT (row_number() OVER (ORDER BY read_time DESC, row_id))::INT AS recency_no, row_id, record_id,
    atd_device_id, read_time, volume
FROM typed WHERE read_time IS NOT NULL QUALIFY recency_no <= 5000
"""

TRAFFIC_PARTITION_LAG = f"""
WITH {MESSAGES},
partitions AS (SELECT unnest([0, 1, 2]) AS partition_no UNION SELECT partition_no FROM decoded),
progress AS (
    SELECT partition_no, count(msg_id) AS message_count,
        max(read_date) FILTER (is_good) AS newest_read,
        newest_read - INTERVAL 10 SECOND AS watermark_time,
        (max(epoch_us(arrived_at)) >= (SELECT max(epoch_us(arrived_at)) FROM decoded) - 20000000)
            IS NOT TRUE AS is_idle
    FROM partitions LEFT JOIN decoded USING (partition_no) GROUP BY partition_no
)
SELECT *,
    (SELECT if(count(watermark_time) = count(*), min(watermark_time), NULL) FROM progress)
        AS strict_watermark,
    (SELECT min(watermark_time) FROM progress WHERE NOT is_idle) AS active_watermark
FROM progress
"""

TRAFFIC_SENSOR_OUTAGES = f"""
WITH {_COUNTS}
SELECT atd_device_id,
    lag(window_end) OVER (PARTITION BY atd_device_id ORDER BY window_start) AS outage_start,
    window_start AS outage_end, date_diff('minute', outage_start, outage_end) // 15
        AS missing_windows
FROM totals QUALIFY missing_windows > 0
"""

TRAFFIC_WATERMARK_LOSSES = f"""
WITH {MESSAGES},
arrived AS (
    SELECT *, unnest([10, 60, 3600, 21600]) AS delay_seconds,
        max(read_date) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS newest
    FROM good
),
judged AS (
    SELECT *, (newest >= window_start + to_seconds(900 + delay_seconds)) IS TRUE AS is_late
    FROM arrived
)
SELECT delay_seconds, count(*) FILTER (is_late) AS late_messages,
    late_messages / count(*) AS late_share, sum(if(is_late, volume, 0))::BIGINT AS late_volume,
    count(DISTINCT (atd_device_id, window_start)) FILTER (is_late) AS affected_totals
FROM judged GROUP BY delay_seconds
"""

# Reference data for validating the published messages, approximate results and models.

_TEXT_CELLS = ", ".join(f"coalesce({name}, '') AS {name}" for name in PAYLOAD_FIELDS)

NUMBERED_PAYLOADS = f"""
SELECT atd_device_id, row_number() OVER (PARTITION BY atd_device_id ORDER BY read_date, row_id),
    record_id, atd_device_id, read_date, intersection_name, direction, movement,
    lower(heavy_vehicle) = 'true', {integer("volume")} AS vehicles,
    {decimal("speed_average")} AS speed, {integer("bin_duration")} AS seconds
FROM (SELECT row_id, {_TEXT_CELLS} FROM traffic_counts)
WHERE vehicles IS NOT NULL AND seconds IS NOT NULL AND (speed IS NOT NULL OR speed_average = '')
"""

EXACT_SPEED_PERCENTILES = f"""
WITH {_COUNTS},
running AS (
    SELECT atd_device_id, coalesce(direction, '') AS lane, speed,
        sum(vehicles) OVER (PARTITION BY atd_device_id, lane ORDER BY speed) AS up_to,
        sum(vehicles) OVER (PARTITION BY atd_device_id, lane) AS overall
    FROM typed WHERE atd_device_id <> '' AND vehicles > 0 AND speed IS NOT NULL
)
SELECT atd_device_id, lane, overall::BIGINT, min(speed) FILTER (up_to * 2 >= overall),
    min(speed) FILTER (up_to * 100 >= overall * 85)
FROM running GROUP BY ALL
"""

LAST_DAY_TOTALS_WITH_BASELINES = f"""
WITH {_COUNTS}
SELECT atd_device_id, window_start, window_total_volume,
    avg(window_total_volume) FILTER (window_start < '2026-07-30') OVER sensor AS baseline
FROM totals WINDOW sensor AS (PARTITION BY atd_device_id)
QUALIFY window_start::DATE = '2026-07-30' AND baseline IS NOT NULL
"""

VOLUMES_BY_HOUR_OF_DAY = f"""
WITH {_COUNTS},
hours AS (
    SELECT atd_device_id, hour(read_time) AS hour, sum(vehicles) AS total FROM counts GROUP BY ALL
)
SELECT atd_device_id, list(total ORDER BY hour) FROM hours
GROUP BY ALL HAVING count(*) = 24 AND sum(total) > 0
"""
