"""Input tables for the named queries, each a Parquet file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "climate_points": """
        write_id bigint, measurement string, station string, point_time timestamp,
        temperature_c double, precipitation_mm double, written_at timestamp""",
    "climate_lines": "file_id bigint, line_no bigint, station string, line_text string",
    "weather_offset_rows": """
        row_id bigint, site string, formatted_date string, summary string, precip_type string,
        temperature_c string, apparent_temperature_c string, humidity string,
        wind_speed_kmh string, wind_bearing_deg string, visibility_km string, cloud_cover string,
        pressure_mb string""",
    "weather_local_rows": """
        row_id bigint, site string, date_time string, temp_c string, dew_point_c string,
        humidity_pct string, wind_speed_kmh string, visibility_km string, pressure_kpa string,
        weather string""",
    "dashboard_views": """
        view_id bigint, range_start timestamp, range_stop timestamp, window_seconds int""",
    "traffic_counts": """
        row_id bigint, record_id string, atd_device_id string, read_date string,
        intersection_name string, direction string, movement string, heavy_vehicle string,
        volume string, speed_average string, bin_duration string""",
    "traffic_messages": """
        msg_id bigint, partition_no int, msg_key string, msg_value string, arrived_at timestamp""",
    "web_link_lines": "file_id bigint, line_text string",
    "patent_citations": "row_id bigint, citing_id bigint, cited_id bigint",
    "patent_lookups": "lookup_id bigint, patent_id bigint, target_id bigint, direction string",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
