"""Green CSV lines parsed as a stream into a trips sink and a quarantine sink.

Each micro-batch is parsed once (kept in memory while both sinks are written) and
written to ``SINK/batch=N``; a replayed batch overwrites its own folder, so each
sink holds every line exactly once across stops and restarts.  Header, blank and
comment lines go nowhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import run_folder, use_utc
from cabflow.sources.green_csv import GREEN_TRIPS_SQL, classify_green_lines, file_period
from cabflow.schemas import GREEN_NAMES
from cabflow.sources.tables import read_table
from cabflow.streaming.common import file_stream, run_available, table_glob

TRIP_OUT = ["file_name", "line_no", *GREEN_NAMES, "year", "month"]


def _write_both(sink: str, quarantine: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            year, month = file_period(F.col("file_name"))
            rows = batch.where(F.col("kind") == "row").select(
                *TRIP_OUT[:-2], year.alias("year"), month.alias("month")
            )
            rows.write.mode("overwrite").partitionBy("year", "month").parquet(f"{sink}/batch={batch_id}")
            bad = batch.where(F.col("kind") == "bad").select("file_name", "line_no", "line")
            bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def parse_green_stream(spark: SparkSession, source: str, schema, sink: str, quarantine: str,
                       checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Processes every arrived line file; returns (trips, quarantined lines) as written."""
    use_utc(spark)
    lines = file_stream(spark, source, schema, max_files_per_trigger=None, max_bytes_per_trigger=2 << 30).select("file_name", "line_no", "line")
    query = (
        classify_green_lines(lines).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_write_both(sink, quarantine)).trigger(availableNow=True).start()
    )
    run_available(query)
    trips = spark.read.parquet(sink).select(*[F.col(c).cast("int") if c in ("year", "month") else F.col(c) for c in TRIP_OUT])
    bad = spark.read.parquet(quarantine).select("file_name", "line_no", "line")
    return trips, bad


def stream_green_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_green_quarantine")
    schema = read_table(spark, tables_dir, "green_csv_lines").schema
    trips, _ = parse_green_stream(
        spark, table_glob(tables_dir, "green_csv_lines"), schema, f"{folder}/trips", f"{folder}/quarantine",
        f"{folder}/checkpoint",
    )
    return trips


# DuckDB SQL for the trips sink after all lines were read.
STREAM_GREEN_QUARANTINE_SQL = GREEN_TRIPS_SQL
