"""Reading JSON files: one record a line, or one document a file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_json(spark: SparkSession, *paths: str, schema: StructType | str | None = None, whole_files: bool = False, **options: str) -> DataFrame:
    """Reads JSON files or folders of them, compressed or not.

    ``schema`` names the fields to keep and their types; a ``variant`` field takes a
    part of any shape.  Without it Spark finds the fields in one more pass over the files.  With
    ``whole_files`` a file holds one document or an array of records, over any number of lines.
    """
    reader = spark.read.options(multiLine=str(whole_files).lower(), **options)
    return (reader.schema(schema) if schema is not None else reader).json(list(paths))
