"""Approximate summaries of yellow trips for planning around skewed zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.time import time_bucket
from cabflow.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from cabflow.plans import trips as T


def fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile fare per pickup zone (rank error within 0.1% of n)."""
    y = T.yellow(spark, tables_dir).select("PULocationID", "fare_amount")
    return approx_quantiles(y, ["PULocationID"], "fare_amount", [0.5, 0.9], ["fare_p50", "fare_p90"], 1000)


def distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct (pickup, dropoff) zone pairs per pickup month (1% standard error)."""
    y = T.yellow(spark, tables_dir).select(
        time_bucket(F.col("tpep_pickup_datetime"), "month").alias("pickup_month"), "PULocationID", "DOLocationID"
    )
    return approx_distinct(y, ["pickup_month"], ["PULocationID", "DOLocationID"], "routes_estimate", 0.01)


def heavy_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zones carrying at least 1.5% of all trips, with their counts."""
    y = T.yellow(spark, tables_dir).select("PULocationID")
    return heavy_hitters(y, "PULocationID", 0.015, "est_count")
