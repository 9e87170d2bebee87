"""SQL fragments shared by the DuckDB reference queries.

The reference queries define the expected result of each named query on a single machine. They use
timezone-naive UTC timestamps, so they do not depend on the connection's time zone.
"""

NOW = "TIMESTAMP '2026-08-12 14:20:00'"
IN_SPAN = f"point_time >= TIMESTAMP '2015-01-01' AND point_time < {NOW}"
DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
HOUR_MINUTE = "([01][0-9]|2[0-3]):[0-5][0-9]"


def utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def bucket(column: str, seconds: int | str) -> str:
    """Return SQL for the start of the epoch-aligned window containing a timestamp."""
    width = f"({seconds}::BIGINT * 1000000)"
    return f"make_timestamp(epoch_us({column}) - (epoch_us({column}) % {width} + {width}) % {width})"


def integer(column: str) -> str:
    return f"if(regexp_full_match({column}, ' *[+-]?[0-9]+ *'), try_cast({column} AS INT), NULL)"


def decimal(column: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({column}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast({column} AS DOUBLE))
        THEN try_cast({column} AS DOUBLE) END"""


def parse_timestamp(column: str, pattern: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND NOT starts_with({column}, '0000')
        THEN try_cast({column} AS TIMESTAMP) END"""


def iso_time(column: str) -> str:
    return parse_timestamp(column, f"{DATE}T{HOUR_MINUTE}:[0-5][0-9]([.][0-9]{{3}})?")


def flag_anomalies(table: str, partition_keys: str, value_column: str = "value") -> str:
    """Return SQL that adds the baseline ``mean`` and ``stddev`` and an ``is_anomaly`` flag."""
    return f"""
    SELECT *, avg({value_column}) OVER baseline AS mean, stddev_samp({value_column}) OVER baseline AS stddev,
        min({value_column}) OVER baseline < max({value_column}) OVER baseline
            AND round(abs({value_column} - mean) / stddev, 11) > 2 AS is_anomaly
    FROM {table} WINDOW baseline AS (PARTITION BY {partition_keys})"""


CLIMATE = f"""
writes AS (
    SELECT * REPLACE ({utc("point_time")} AS point_time, {utc("written_at")} AS written_at)
    FROM climate_points
),
field_writes AS (
    SELECT *, 'temperature_c' AS field_name, temperature_c AS value
    FROM writes WHERE isfinite(temperature_c)
    UNION ALL
    SELECT *, 'precipitation_mm', precipitation_mm FROM writes WHERE isfinite(precipitation_mm)
),
records AS (
    SELECT measurement, station, field_name, point_time, arg_max(value, write_id) AS value,
        arg_max(written_at, write_id) AS written_at, count(*) AS write_count
    FROM field_writes GROUP BY ALL
),
points AS (
    SELECT measurement, station, point_time,
        arg_max(temperature_c, write_id) FILTER (isfinite(temperature_c)) AS temperature_c,
        arg_max(precipitation_mm, write_id) FILTER (isfinite(precipitation_mm)) AS precipitation_mm,
        max(write_id) AS last_write_id
    FROM writes GROUP BY ALL
),
readings AS (SELECT * FROM records WHERE measurement = 'climate'),
temperatures AS (
    SELECT station, point_time, value FROM readings WHERE field_name = 'temperature_c' AND {IN_SPAN}
)"""

VIEWS = f"""
views AS (
    SELECT * REPLACE ({utc("range_start")} AS range_start, {utc("range_stop")} AS range_stop)
    FROM dashboard_views
)"""

MESSAGES = f"""
objects AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS body FROM traffic_messages
),
members AS (
    SELECT msg_id, partition_no, arrived_at,
        CASE WHEN json_type(body, '$.atd_device_id') = 'VARCHAR'
            THEN nullif(body ->> '$.atd_device_id', '') END AS atd_device_id,
        CASE WHEN json_type(body, '$.record_id') = 'VARCHAR'
            THEN nullif(body ->> '$.record_id', '') END AS record_id,
        CASE WHEN json_type(body, '$.volume') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> '$.volume' AS INT) END AS volume,
        {iso_time("(body ->> '$.read_date')")} AS read_date
    FROM objects
),
decoded AS (
    SELECT *, atd_device_id IS NOT NULL AND volume IS NOT NULL AND read_date IS NOT NULL AS is_good
    FROM members
),
good AS (SELECT *, {bucket("read_date", 900)} AS window_start FROM decoded WHERE is_good)"""

WEB = r"""
links AS (
    SELECT file_id, regexp_extract_all(line_text, '[0-9]+') AS numbers,
        try_cast(numbers[1] AS BIGINT) AS src, try_cast(numbers[2] AS BIGINT) AS dst
    FROM web_link_lines
    WHERE regexp_full_match(line_text, '[ \t]*[0-9]{1,18}[ \t]+[0-9]{1,18}[ \t]*')
),
edges AS (SELECT DISTINCT src, dst FROM links)"""

DEGREES = """
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
degrees AS (
    SELECT id, (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
        (SELECT count(*) FROM edges WHERE src = id) AS out_degree
    FROM vertices
),
most_linked AS (
    SELECT (row_number() OVER (ORDER BY in_degree DESC, id))::INT AS top_rank, id, in_degree
    FROM degrees WHERE in_degree > 0 QUALIFY top_rank <= 50
)"""
