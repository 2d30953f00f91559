"""Typed trip tables of each service, read from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.session import use_utc
from cabflow.sources.green_csv import green_trips
from cabflow.sources.tables import read_table


def yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "yellow_trips")


def green(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed green CSV lines as typed trips (see ``cabflow.sources.green_csv``)."""
    use_utc(spark)
    return green_trips(read_table(spark, tables_dir, "green_csv_lines"))


def fhv(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "fhv_trips")


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_zones")


def payment_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payment_types")


def monthly_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "monthly_files")
