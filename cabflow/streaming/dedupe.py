"""Repeated yellow trips dropped from the stream of arriving files.

The seen fingerprints live in the checkpointed state store (no watermark: a repeat
of any age is still dropped), and the output goes to a file sink, whose commit log
makes each micro-batch land exactly once, so no fingerprint is emitted twice, also
across restarts.  The state grows with the number of distinct trips, so the
RocksDB state store is used unless the session chose another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.functions.fingerprint import yellow_fingerprint
from cabflow.plans.loads import YELLOW_FINGERPRINT_SQL
from cabflow.session import run_folder, use_utc
from cabflow.sources.tables import read_table
from cabflow.streaming.common import file_stream, run_available, table_glob

FIELDS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
          "fare_amount", "trip_distance"]
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prefer_rocksdb(spark: SparkSession) -> None:
    current = spark.conf.get(_PROVIDER, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER, _ROCKSDB)


def dedupe_stream(spark: SparkSession, source: str, schema, sink: str, checkpoint: str) -> DataFrame:
    """Processes every arrived trip file; returns the deduplicated trips written so far."""
    use_utc(spark)
    _prefer_rocksdb(spark)
    trips = file_stream(spark, source, schema, max_files_per_trigger=None, max_bytes_per_trigger=2 << 30).select(yellow_fingerprint().alias("unique_row_id"), *FIELDS)
    query = (
        trips.dropDuplicates(["unique_row_id"]).writeStream.format("parquet").outputMode("append")
        .option("path", sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    run_available(query)
    return spark.read.parquet(sink).select("unique_row_id", *FIELDS)


def stream_dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_dedupe_trips")
    schema = read_table(spark, tables_dir, "yellow_trips").schema
    return dedupe_stream(spark, table_glob(tables_dir, "yellow_trips"), schema, f"{folder}/trips", f"{folder}/checkpoint")


# DuckDB SQL for the deduplicated output after all files were read.
STREAM_DEDUPE_TRIPS_SQL = f"SELECT DISTINCT {YELLOW_FINGERPRINT_SQL} AS unique_row_id, {', '.join(FIELDS)} FROM yellow_trips"
