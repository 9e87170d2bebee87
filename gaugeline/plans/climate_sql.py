"""DuckDB reference SQL for the climate queries."""

from gaugeline.plans.standard_sql import (
    CLIMATE,
    IN_SPAN,
    NOW,
    VIEWS,
    bucket,
    flag_anomalies,
)

_ANOMALY_FLAGS = f"{CLIMATE}, judged AS ({flag_anomalies('temperatures', 'station')})"
_HOUR = bucket("point_time", 3600)

HOURLY_MEAN_TEMPERATURE = f"""
WITH {CLIMATE}
SELECT station, least({_HOUR} + INTERVAL 1 HOUR, {NOW}) AS window_time,
    avg(value) AS mean_temperature_c
FROM temperatures GROUP BY ALL
"""

SLIDING_MEAN_TEMPERATURE = f"""
WITH {CLIMATE}
SELECT station, {_HOUR} + to_hours(ahead) AS window_end, count(*) AS reading_count,
    avg(value) AS mean_temperature_c
FROM (SELECT *, unnest(range(1, 25)) AS ahead FROM temperatures)
WHERE window_end <= {NOW} GROUP BY ALL
"""

HOURLY_GAP_FILL = f"""
WITH {CLIMATE},
hours AS (SELECT station, {_HOUR} AS hour_start, avg(value) AS mean FROM temperatures GROUP BY ALL),
steps AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER in_time) AS distance,
        lead(mean) OVER in_time AS next_mean
    FROM hours WINDOW in_time AS (PARTITION BY station ORDER BY hour_start)
)
SELECT station, hour_start, mean AS temperature_c, false AS is_filled FROM hours
UNION ALL
SELECT station, hour_start + to_hours(ahead), mean + (next_mean - mean) * ahead / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS ahead FROM steps WHERE distance BETWEEN 2 AND 7)
"""

CLIMATE_SERIES_GAPS = f"""
WITH {CLIMATE}
SELECT station, field_name,
    lag(point_time) OVER (PARTITION BY station, field_name ORDER BY point_time) AS gap_start,
    point_time AS gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM readings WHERE {IN_SPAN} QUALIFY gap_seconds > 3600
"""

CLIMATE_MONTHLY_COMPLETENESS = f"""
WITH {CLIMATE},
months AS (
    SELECT station, field_name, date_trunc('month', point_time)::TIMESTAMP AS month_start,
        count(DISTINCT {_HOUR}) AS observed_hours
    FROM readings WHERE {IN_SPAN} GROUP BY ALL
)
SELECT *,
    ceil(epoch(least(month_start + INTERVAL 1 MONTH, {NOW}) - month_start) / 3600)::BIGINT
        AS expected_hours,
    observed_hours / expected_hours AS completeness
FROM months
"""

CLIMATE_WRITE_DELAYS = f"""
WITH {CLIMATE}
SELECT station, count(*) AS write_count, count(*) FILTER (delay < 0) AS early_writes,
    count(*) FILTER (written_at::DATE > point_time::DATE) AS missed_writes,
    avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM (SELECT *, floor(epoch(written_at) - epoch(point_time))::BIGINT AS delay FROM writes)
WHERE measurement = 'climate' AND {IN_SPAN} GROUP BY station
"""

TEMPERATURE_ANOMALIES = f"""
WITH {_ANOMALY_FLAGS}
SELECT station, point_time, value AS temperature_c FROM judged WHERE is_anomaly
"""

TEMPERATURE_ANOMALY_SUMMARY = f"""
WITH {_ANOMALY_FLAGS}
SELECT station, count(*) AS reading_count, avg(value) AS mean_c, stddev_samp(value) AS stddev_c,
    mean_c - 2 * stddev_c AS lower_c, mean_c + 2 * stddev_c AS upper_c,
    count(*) FILTER (is_anomaly) AS anomaly_count, anomaly_count / reading_count AS anomaly_share
FROM judged GROUP BY station
"""

MOST_EXTREME_ANOMALY = f"""
WITH {_ANOMALY_FLAGS}
SELECT station, point_time, value AS temperature_c, (value - mean) / stddev AS z_score
FROM judged WHERE is_anomaly
QUALIFY row_number() OVER (PARTITION BY station ORDER BY abs(value - mean) DESC, point_time) = 1
"""

FIRST_SERIES_BASELINE_ANOMALIES = f"""
WITH {CLIMATE},
baseline AS (
    SELECT station, if(min(value) = max(value), min(value), avg(value)) AS mean,
        stddev_samp(value) AS stddev
    FROM temperatures GROUP BY station ORDER BY station LIMIT 1
)
SELECT station, (SELECT station FROM baseline) AS baseline_station, count(*) AS reading_count,
    count(*) FILTER (value < (SELECT mean - 2 * stddev FROM baseline)) AS below_count,
    count(*) FILTER (value > (SELECT mean + 2 * stddev FROM baseline)) AS above_count
FROM temperatures GROUP BY station
"""

SEASONAL_TEMPERATURE_ANOMALIES = f"""
WITH {CLIMATE}, judged AS ({flag_anomalies("temperatures", "station, month(point_time)")})
SELECT station, point_time, value AS temperature_c, mean AS baseline_mean_c,
    (value - mean) / stddev AS z_score
FROM judged WHERE is_anomaly
"""

TRAILING_BASELINE_ANOMALIES = f"""
WITH {CLIMATE}
SELECT station, point_time, value AS temperature_c, count(*) OVER past AS baseline_count,
    avg(value) OVER past AS baseline_mean_c
FROM temperatures
WINDOW past AS (
    PARTITION BY station ORDER BY point_time
    RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 SECOND PRECEDING
)
QUALIFY baseline_count >= 24 AND CASE
    WHEN min(value) OVER past = max(value) OVER past THEN value <> min(value) OVER past
    ELSE round(abs(value - baseline_mean_c) / stddev_samp(value) OVER past, 11) > 2 END
"""

ANOMALY_EPISODES = f"""
WITH {_ANOMALY_FLAGS},
sided AS (
    SELECT *, CASE WHEN is_anomaly THEN if(value < mean, 'cold', 'warm') END AS side FROM judged
),
marked AS (
    SELECT *, (lag(side) OVER in_time = side
        AND point_time <= lag(point_time) OVER in_time + INTERVAL 1 HOUR) IS NOT TRUE AS begins
    FROM sided WINDOW in_time AS (PARTITION BY station ORDER BY point_time)
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY station ORDER BY point_time) AS episode
    FROM marked
)
SELECT station, side, min(point_time) AS first_time, max(point_time) AS last_time,
    count(*) AS reading_count, if(side = 'cold', min(value), max(value)) AS peak_c
FROM numbered WHERE side IS NOT NULL GROUP BY station, side, episode
"""

_IN_VIEWS = f"""{CLIMATE}, {VIEWS},
viewed AS (
    SELECT * FROM readings JOIN views ON point_time >= range_start AND point_time < range_stop
)"""

DASHBOARD_WINDOW_MEANS = f"""
WITH {_IN_VIEWS}
SELECT view_id, station, field_name,
    least({bucket("point_time", "window_seconds")} + to_seconds(window_seconds), range_stop)
        AS window_time,
    avg(value) AS mean_value
FROM viewed WHERE window_seconds >= 1 GROUP BY ALL
"""

DASHBOARD_ANOMALY_COUNT = f"""
WITH {_IN_VIEWS},
judged AS ({flag_anomalies("viewed WHERE field_name = 'temperature_c'", "view_id, station")})
SELECT view_id, station, count(*) AS anomaly_count FROM judged WHERE is_anomaly GROUP BY ALL
"""

DASHBOARD_LATEST_TEMPERATURE = f"""
WITH {CLIMATE}
SELECT station, point_time, value AS temperature_c
FROM temperatures WHERE point_time >= {NOW} - INTERVAL 6 HOUR
QUALIFY point_time = max(point_time) OVER (PARTITION BY station)
"""

# Exact reference values for validating the approximate queries and models.

SORTED_TEMPERATURES = f"""
WITH {CLIMATE}
SELECT station, list(value ORDER BY value) FROM temperatures GROUP BY station
"""

EXACT_CARDINALITIES = f"""
WITH {CLIMATE}
SELECT measurement, label, count(*), count(DISTINCT (station, point_time)), count(DISTINCT station)
FROM (SELECT *, unnest([year(point_time)::VARCHAR, 'all']) AS label FROM writes) GROUP BY ALL
"""

ALL_YEAR_TEMPERATURES = f"""
WITH {CLIMATE}
SELECT station, list([epoch(point_time), value]) FROM temperatures GROUP BY station
HAVING count(DISTINCT month(point_time)) = 12 AND count(DISTINCT hour(point_time)) = 24
"""

LAST_WEEK_MEANS_WITH_BASELINES = f"""
WITH {CLIMATE},
hours AS (SELECT station, {_HOUR} AS start, avg(value) AS mean FROM temperatures GROUP BY ALL)
SELECT later.*, earlier.mean FROM hours AS later JOIN hours AS earlier USING (station)
WHERE later.start = earlier.start + INTERVAL 6 HOUR AND later.start >= '2026-08-06'
"""
