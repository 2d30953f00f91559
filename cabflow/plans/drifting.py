"""Stack monthly files whose columns and types changed over the years into one table."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabflow import catalog
from cabflow.operators.transforms import union_drifting
from cabflow.sources.tables import parquet_scan

#: Spark's conditions for files that are damaged, empty or missing; any other error fails the run.
UNREADABLE = ("CANNOT_READ_FILE_FOOTER", "UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND", "FAILED_READ_FILE")


def stack_files(spark: SparkSession, files: Mapping[str, str], wanted: StructType) -> DataFrame:
    """Writes the rows of all readable Parquet files to a ``trips`` table and returns it.

    ``files`` maps each file's name, which its rows carry as ``source_file``, to its path.
    Columns match by name in any case and order and take the wanted types; one that a
    file lacks is null there, and one that no file has is left out.

    Each file, or folder of part files, is written by a job of its own, so one with damaged
    data anywhere adds nothing, and the others are unharmed.  It is listed with the reason
    in the table ``unreadable_files`` beside the trips.  Without any readable file the
    result is empty and has all wanted columns.
    """
    db, folder = catalog.run_database(spark, "stack_files")

    def load(numbered: tuple[int, tuple[str, str]]) -> tuple[str, str | None, set[str]]:
        number, (name, path) = numbered
        try:
            rows = parquet_scan(spark, path)
            present = {c.lower() for c in rows.columns}
            mine = StructType([f for f in wanted.fields if f.name.lower() in present] or wanted.fields[:1])
            union_drifting([rows], mine).write.parquet(f"{folder}/trips/{number}")
        except (PySparkException, Py4JJavaError) as error:
            reason = next((r for r in UNREADABLE if r in str(error)), None)
            if reason is None:
                raise
            return name, reason, set()
        return name, None, present

    with ThreadPoolExecutor(8) as pool:
        loaded = list(pool.map(load, enumerate(files.items())))
    present = set().union(*[columns for *_, columns in loaded])
    kept = [f for f in wanted.fields if f.name.lower() in present or not present]
    columns = [(f.name, f.dataType.simpleString()) for f in kept]
    trips = catalog.create_table(spark, f"{db}.trips", [*columns, ("source_file", "string")], f"{folder}/trips", ["source_file"])
    catalog.add_partitions(spark, trips, "source_file", {name: f"{folder}/trips/{i}" for i, (name, reason, _) in enumerate(loaded) if reason is None})
    report = spark.createDataFrame([(name, reason) for name, reason, _ in loaded if reason], "file_name string, reason string")
    catalog.replace_table(report, f"{db}.unreadable_files", f"{folder}/unreadable_files")
    return spark.table(trips)
