"""Schemas and reader for the service's raw tables, each stored as a Parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = "record_id bigint, topic string, record_ts timestamp, msg_key string, msg_value string"

SCHEMAS = {
    "ping_messages": MESSAGE_SCHEMA,
    "order_messages": MESSAGE_SCHEMA,
    "taxi_trips": (
        "trip_id bigint, delivered_on date, vendorid string, tpep_pickup_datetime string, "
        "tpep_dropoff_datetime string, passenger_count string, trip_distance string, "
        "pickup_longitude string, pickup_latitude string, dropoff_longitude string, "
        "dropoff_latitude string, payment_type string, fare_amount string, note string"
    ),
    "trip_file_lines": "file_name string, line_no bigint, line_text string",
    "snapshot_lines": "file_path string, line_no bigint, line_text string",
    "file_events": "event_id bigint, event_ts timestamp, event_type string, file_path string",
    "road_pings": "record_id bigint, record_ts timestamp, ride_id bigint, lon double, lat double",
    "service_areas": (
        "area_id bigint, area_name string, "
        "min_lon double, max_lon double, min_lat double, max_lat double"
    ),
    "map_requests": (
        "request_id bigint, start_date string, end_date string, threshold string, slot string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
