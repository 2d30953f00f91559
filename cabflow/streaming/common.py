"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = 1, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Rows of the files arriving at ``path`` (a folder, a glob or one file), oldest first.

    ``max_files_per_trigger=1`` makes every arriving file its own micro-batch; ``None`` takes
    all that have arrived, or as many as ``max_bytes_per_trigger`` allows.  Each micro-batch
    has a cost of its own, so a job over many small files should not take them singly.
    """
    r = spark.readStream.format(fmt).schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        r = r.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return r.load(path)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Waits for an ``availableNow`` query to drain what has arrived; re-raises its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def table_glob(tables_dir: str, name: str) -> str:
    """A glob matching exactly one table file, usable as a file-stream source.

    A file stream watches a folder or a glob; a brace pattern names the single
    ``NAME.parquet`` file of a folder of tables (new files arriving under the same
    name pattern in a folder are picked up the same way).
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"
