"""Yellow hourly revenue per pickup zone, maintained as trip files arrive.

A streaming aggregation keeps running totals per (hour, zone) in the checkpointed
state store; there is no watermark, so a late row of any age still updates its
hour.  Each micro-batch emits the updated totals (``update`` mode) and
``foreachBatch`` writes them into a table partitioned by day, replacing the rows
of those keys.  Because the emitted values are totals, replaying a batch after a
failure rewrites the same values: the table never double counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import catalog
from cabflow.functions.time import ntz, time_bucket
from cabflow.operators.aggregates import exact_sum
from cabflow.sources.tables import read_table
from cabflow.streaming.common import file_stream, run_available, table_glob

SINCE = dt.datetime(2020, 1, 1)
RESULT_COLUMNS = [("hour", "timestamp"), ("zone", "int"), ("amount", "double"), ("number_records", "bigint"),
                  ("day", "date")]


def hourly_totals(stream: DataFrame) -> DataFrame:
    """Running exact totals per hour and zone (state grows with hours x zones, not rows)."""
    trips = stream.where(F.col("tpep_pickup_datetime") >= ntz(SINCE))
    return trips.groupBy(
        time_bucket(F.col("tpep_pickup_datetime"), "hour").alias("hour"), F.col("PULocationID").alias("zone")
    ).agg(exact_sum(F.col("total_amount")).alias("amount"), F.count(F.lit(1)).alias("number_records"))


def _upsert_totals(spark: SparkSession, table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        updated = batch.select(
            "hour", "zone", "amount", "number_records",
            F.to_date("hour").alias("day"),
        )
        days = [r[0] for r in updated.select("day").distinct().collect()]
        if not days:
            return
        current = spark.table(table).where(F.col("day").isin(days))
        kept = current.join(updated.select("hour", "zone"), ["hour", "zone"], "left_anti")
        catalog.replace_partitions(spark, table, "day", kept.unionByName(updated), days)

    return write


def maintain_hourly_revenue(spark: SparkSession, source: str, schema, table: str, table_path: str,
                            checkpoint: str) -> DataFrame:
    """Processes every file that has arrived at ``source`` and returns the result table."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    catalog.create_table(spark, table, RESULT_COLUMNS, table_path, ["day"])
    totals = hourly_totals(file_stream(spark, source, schema, max_files_per_trigger=None, max_bytes_per_trigger=2 << 30))
    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_totals(spark, table))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.table(table).select("hour", "zone", "amount", "number_records")


def stream_hourly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the yellow trip files of a folder of tables into the hourly table."""
    schema = read_table(spark, tables_dir, "yellow_trips").schema
    db, folder = catalog.run_database(spark, "stream_hourly_zone_revenue")
    return maintain_hourly_revenue(
        spark, table_glob(tables_dir, "yellow_trips"), schema, f"{db}.hourly_zone_revenue",
        f"{folder}/result", f"{folder}/checkpoint",
    )


# DuckDB SQL for the final table after all files were read.
STREAM_HOURLY_ZONE_REVENUE_SQL = """SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, PULocationID AS zone,
  CAST(SUM(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE) AS amount, COUNT(*) AS number_records
FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY ALL"""
