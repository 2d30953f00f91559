"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of ``NAME.parquet`` tables.

    Column pruning and filters reach the Parquet scan, so callers should select and
    filter as early as they like and let Catalyst push them down.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def parquet_scan(spark: SparkSession, *paths: str) -> DataFrame:
    """Reads Parquet files, folders or globs (``year=*/month=*``) as one table."""
    return spark.read.parquet(*paths)
