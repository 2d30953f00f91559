"""How far late and corrected trips moved hourly revenue after it was first reported.

Each arriving file may bring a new version of a trip.  The stream keeps one amount per trip
and file in a table by pickup day, and what was first reported and what holds now follow from
these versions and the manifest alone.  Merging a file again changes nothing, so neither batch
sizes nor replays or restarts change the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import catalog
from cabflow.functions.time import ntz, time_bucket
from cabflow.session import use_utc
from cabflow.sources.tables import read_table
from cabflow.streaming.common import file_stream, run_available, table_glob

SINCE = dt.datetime(2020, 1, 1)
TRIP = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
VERSION_COLUMNS = [
    ("VendorID", "int"), ("tpep_pickup_datetime", "timestamp"), ("tpep_dropoff_datetime", "timestamp"), ("PULocationID", "int"),
    ("DOLocationID", "int"), ("source_file", "string"), ("total_amount", "double"), ("day", "date"),
]
RESULT_COLUMNS = [
    ("hour", "timestamp"), ("zone", "int"), ("late_trips", "bigint"), ("corrected_trips", "bigint"), ("first_amount", "decimal(18,2)"),
    ("current_amount", "decimal(18,2)"), ("amount_change", "decimal(18,2)"), ("day", "date"),
]


def one_per_file(trips: DataFrame) -> DataFrame:
    """The version of each trip in each file: its largest amount there."""
    return trips.groupBy(*TRIP, "source_file", "day").agg(F.max("total_amount").alias("total_amount"))


def _arrival(published: Column, name: Column) -> Column:
    """Orders files by publication, unlisted ones last, then by name."""
    return F.struct(published.isNull().alias("unlisted"), published.alias("published"), name.alias("name"))


def corrections(versions: DataFrame, manifest: DataFrame) -> DataFrame:
    """Late and corrected trips and the amounts then and now, per hour and zone that has such trips.

    An hour is first reported with the first yellow file of its month; without one, its
    first report is empty.  ``manifest`` lists files by ``file_name`` with their
    ``service_type``, ``period`` and ``published_at``.
    """
    listed = manifest.select(F.col("file_name").alias("source_file"), "published_at")
    yellow = manifest.where("service_type = 'yellow'")
    firsts = yellow.groupBy(F.col("period").cast("date").alias("month")).agg(F.min(_arrival(F.col("published_at"), F.col("file_name"))).alias("first"))
    rows = versions.join(listed, "source_file", "left").join(firsts, F.trunc("day", "MM") == F.col("month"), "left")
    arrival = _arrival(F.col("published_at"), F.col("source_file"))
    version = F.struct(arrival.alias("arrival"), F.col("total_amount").alias("amount"))
    trips = rows.groupBy(*TRIP, "day").agg(F.max(F.when(arrival <= F.col("first"), version)).alias("then"), F.max(version).alias("now"))

    def total(amount: str) -> Column:
        cents = F.round(F.sum(F.col(amount).try_cast("decimal(28,10)")), 2)
        return F.coalesce(cents, F.lit(0)).try_cast("decimal(18,2)")

    hours = trips.groupBy(time_bucket(F.col("tpep_pickup_datetime"), "hour").alias("hour"), F.col("PULocationID").alias("zone"), "day").agg(
        F.count_if(F.col("then").isNull()).alias("late_trips"), F.count_if(F.col("then.amount") != F.col("now.amount")).alias("corrected_trips"),
        total("then.amount").alias("first_amount"), total("now.amount").alias("current_amount"),
    )
    change = (F.col("current_amount") - F.col("first_amount")).cast("decimal(18,2)")
    return hours.where("late_trips + corrected_trips > 0").withColumn("amount_change", change)


def _merge_files(spark: SparkSession, versions: str, result: str, manifest: DataFrame):
    def merge(batch: DataFrame, batch_id: int) -> None:
        new = one_per_file(batch.where(F.col("tpep_pickup_datetime") >= ntz(SINCE)).withColumn("day", F.to_date("tpep_pickup_datetime")))
        days = {r[0] for r in new.select("day").distinct().collect()}
        if not days:
            return
        kept = spark.table(versions).where(F.col("day").isin(days))
        catalog.replace_partitions(spark, versions, "day", one_per_file(kept.unionByName(new.select(*kept.columns))), days)
        # A month's first file settles the first report of all its days, also of those it has no trips for.
        arrived = batch.select(F.col("source_file").alias("file_name")).distinct()
        months = {r[0] for r in manifest.join(arrived, "file_name").select(F.trunc("period", "MM")).distinct().collect()}
        stored = catalog.partition_values(spark, versions)
        days |= {d for d in map(dt.date.fromisoformat, stored) if d.replace(day=1) in months}
        catalog.replace_partitions(spark, result, "day", corrections(spark.table(versions).where(F.col("day").isin(days)), manifest), days)

    return merge


def maintain_corrections(spark: SparkSession, source: str, schema, manifest: DataFrame, db: str, folder: str, checkpoint: str) -> DataFrame:
    """Takes in every file that has arrived at ``source``; returns the table ``late_revenue`` of ``db``."""
    use_utc(spark)
    versions = catalog.create_table(spark, f"{db}.trip_versions", VERSION_COLUMNS, f"{folder}/trip_versions", ["day"])
    result = catalog.create_table(spark, f"{db}.late_revenue", RESULT_COLUMNS, f"{folder}/late_revenue", ["day"])
    query = (
        file_stream(spark, source, schema, max_files_per_trigger=None, max_bytes_per_trigger=2 << 30).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_merge_files(spark, versions, result, manifest)).trigger(availableNow=True).start()
    )
    run_available(query)
    return spark.table(result).drop("day")


def stream_late_revenue_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the yellow trip files of a folder of tables into the table of corrections."""
    db, folder = catalog.run_database(spark, "late_revenue")
    schema, manifest = read_table(spark, tables_dir, "yellow_trips").schema, read_table(spark, tables_dir, "monthly_files")
    return maintain_corrections(spark, table_glob(tables_dir, "yellow_trips"), schema, manifest, db, folder, f"{folder}/checkpoint")


# DuckDB SQL for the final table after all files were read.
STREAM_LATE_REVENUE_CORRECTIONS_SQL = f"""WITH f AS (SELECT file_name, period, service_type, row_number() OVER (ORDER BY published_at, file_name) AS n FROM monthly_files),
m AS (SELECT period, MIN(n) AS first FROM f WHERE service_type = 'yellow' GROUP BY period),
v AS (SELECT {", ".join(TRIP)}, coalesce(f.n, 1000000) AS n, source_file, MAX(total_amount) AS amount FROM yellow_trips
  LEFT JOIN f ON file_name = source_file WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01' GROUP BY ALL),
t AS (SELECT {", ".join(TRIP)}, arg_max(amount, (n, source_file)) AS now, arg_max(amount, (n, source_file)) FILTER (WHERE n <= first) AS was
  FROM v LEFT JOIN m ON m.period = date_trunc('month', tpep_pickup_datetime) GROUP BY ALL),
h AS (SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, PULocationID AS zone, COUNT(*) FILTER (WHERE was IS NULL) AS late_trips,
  COUNT(*) FILTER (WHERE was != now) AS corrected_trips, CAST(coalesce(SUM(CAST(was AS DECIMAL(28,10))), 0) AS DECIMAL(18,2)) AS first_amount,
  CAST(SUM(CAST(now AS DECIMAL(28,10))) AS DECIMAL(18,2)) AS current_amount FROM t GROUP BY ALL)
SELECT *, CAST(current_amount - first_amount AS DECIMAL(18,2)) AS amount_change FROM h WHERE late_trips + corrected_trips > 0"""
