"""Newly arrived yellow monthly files merged into the fingerprinted target.

Each run takes all files that arrived since the last one as one micro-batch, so a monthly
file delivered in several parts is still one unit.  They are merged one file at a time, in arrival order (manifest publication time, then name),
exactly as the monthly merge load does: rows whose fingerprint the target lacks
are inserted, repeats within the file included.  Progress is checkpointed by the
file source.  Replaying a batch after a stop is harmless: a file merged before
finds all its fingerprints already in the target and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import catalog
from cabflow.plans.loads import MONTHLY_MERGE_LOAD_SQL, _tag_yellow, _yellow_target, merge_new_rows
from cabflow.session import use_utc
from cabflow.sources.tables import read_table
from cabflow.streaming.common import file_stream, run_available, table_glob


def _merge_files(spark: SparkSession, target: str, manifest: DataFrame):
    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            files = batch.select(F.col("source_file").alias("f")).where(F.col("f").isNotNull()).distinct()
            order = files.join(manifest, files["f"] == manifest["file_name"], "left")
            for row in order.orderBy(F.asc_nulls_last("published_at"), "f").collect():
                merge_new_rows(spark, _tag_yellow(batch.where(F.col("source_file") == F.lit(row["f"]))), target)
        finally:
            batch.unpersist()

    return merge


def ingest_files(spark: SparkSession, source: str, schema, manifest: DataFrame, db: str, folder: str,
                 checkpoint: str) -> DataFrame:
    """Merges every arrived file into ``db``'s target; returns the target rows."""
    use_utc(spark)
    target = _yellow_target(spark, db, folder)
    manifest = manifest.select("file_name", "published_at")
    query = (
        file_stream(spark, source, schema, max_files_per_trigger=None).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_merge_files(spark, target, manifest)).trigger(availableNow=True).start()
    )
    run_available(query)
    return spark.table(target).drop("pickup_date")


def ingest_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    db, folder = catalog.run_database(spark, "ingest_new_files")
    schema = read_table(spark, tables_dir, "yellow_trips").schema
    manifest = read_table(spark, tables_dir, "monthly_files")
    return ingest_files(spark, table_glob(tables_dir, "yellow_trips"), schema, manifest, db, folder, f"{folder}/checkpoint")


# DuckDB SQL for the final target: the same rows as the monthly merge load.
INGEST_NEW_FILES_SQL = MONTHLY_MERGE_LOAD_SQL
