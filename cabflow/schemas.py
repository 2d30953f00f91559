"""Canonical column lists and schemas of the trip tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Green monthly CSV header, in file order (20 fields).
GREEN_COLUMNS = [
    ("VendorID", "int"),
    ("lpep_pickup_datetime", "timestamp"),
    ("lpep_dropoff_datetime", "timestamp"),
    ("store_and_fwd_flag", "string"),
    ("RatecodeID", "int"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("ehail_fee", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "int"),
    ("trip_type", "int"),
    ("congestion_surcharge", "double"),
]
GREEN_NAMES = [n for n, _ in GREEN_COLUMNS]
GREEN_HEADER = ",".join(GREEN_NAMES)

# Yellow trip columns, in file order (18 fields).
YELLOW_COLUMNS = [
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("RatecodeID", "int"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
]
YELLOW_NAMES = [n for n, _ in YELLOW_COLUMNS]

# For-hire vehicle trip columns (7 fields).
FHV_COLUMNS = [
    ("hvfhs_license_num", "string"),
    ("dispatching_base_num", "string"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("SR_Flag", "string"),
]
FHV_NAMES = [n for n, _ in FHV_COLUMNS]

# The seven normalized columns of the raw trips layer.
RAW_TRIP_COLUMNS = [
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("pickup_location_id", "int"),
    ("dropoff_location_id", "int"),
    ("fare_amount", "double"),
    ("payment_type", "int"),
    ("taxi_type", "string"),
]

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampNTZType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def struct(columns) -> T.StructType:
    """A StructType from (name, type-name) pairs; timestamps are zone-free."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in columns])


YELLOW_SCHEMA = struct(YELLOW_COLUMNS)
FHV_SCHEMA = struct(FHV_COLUMNS)
RAW_TRIP_SCHEMA = struct(RAW_TRIP_COLUMNS)
