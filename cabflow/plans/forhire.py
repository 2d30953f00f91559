"""For-hire vehicle (FHV) trip reports and conversion."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.apply import apply_function
from cabflow.functions.codes import base_code
from cabflow.functions.text import route_label
from cabflow.functions.time import calendar_date, time_bucket
from cabflow.operators.aggregates import max_duration_by_day
from cabflow.operators.joins import zone_lookup
from cabflow.operators.rankings import top_k
from cabflow.plans import trips as T
from cabflow.schemas import FHV_NAMES, FHV_SCHEMA
from cabflow.session import run_folder, use_utc
from cabflow.sources.csv_files import read_csv_by_name


def max_duration_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest for-hire trip per pickup date, in fractional minutes."""
    return max_duration_by_day(
        T.fhv(spark, tables_dir).select("pickup_datetime", "dropoff_datetime"),
        "pickup_datetime", "dropoff_datetime", "minutes",
    )


def top_days_by_duration(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Days whose longest trip is longest; ties go to the earlier day."""
    days = max_duration_per_day(spark, tables_dir)
    return top_k(days, [F.desc_nulls_last("max_duration_minutes"), F.asc_nulls_last("pickup_date")], k)


def top_dispatch_bases(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Most frequent dispatching bases (exact text); ties to the smaller base, null last."""
    counts = T.fhv(spark, tables_dir).groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("trip_count"))
    return top_k(counts, [F.desc("trip_count"), F.asc_nulls_last("dispatching_base_num")], k)


def route_counts(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per ``pu_do_pair`` of zone names; unknown routes form one null group.

    Trips are first counted per (pickup id, dropoff id) with partial aggregation, so
    only that small table meets the (broadcast) zone lookup, twice.
    """
    pairs = fhv.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    lookup = zone_lookup(zones, "Zone")
    pu = lookup.select(F.col("zone_key").alias("pu_key"), F.col("Zone").alias("pu_zone"))
    do = lookup.select(F.col("zone_key").alias("do_key"), F.col("Zone").alias("do_zone"))
    joined = pairs.join(pu, pairs["PULocationID"] == pu["pu_key"], "left").join(
        do, pairs["DOLocationID"] == do["do_key"], "left"
    )
    return joined.groupBy(route_label(F.col("pu_zone"), F.col("do_zone")).alias("pu_do_pair")).agg(
        F.sum("n").cast("bigint").alias("trip_count")
    )


def top_routes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    counts = route_counts(T.fhv(spark, tables_dir).select("PULocationID", "DOLocationID"), T.zones(spark, tables_dir))
    return top_k(counts, [F.desc("trip_count"), F.asc_nulls_last("pu_do_pair")], k)


def load_csv_files(spark: SparkSession, paths: Sequence[str], types: str = "declared") -> DataFrame:
    """Monthly for-hire CSV files as trips, whatever the order of their columns.

    ``types``: ``declared`` gives the types of the trips table, ``text`` keeps every field
    as text, ``inferred`` finds types that hold all values.
    """
    if types not in ("declared", "text", "inferred"):
        raise ValueError(f"unknown types: {types}")
    use_utc(spark)
    return read_csv_by_name(spark, paths, FHV_SCHEMA if types == "declared" else None, infer=types == "inferred", file_column="source_file")


def base_activity(trips: DataFrame, clean: Callable[[str], str | None]) -> DataFrame:
    """Trips, shared trips and pickup zones per base and month, with bases as ``clean`` names them.

    Trips are counted by their base as written first, so the caller's Python function sees
    few rows and the busiest base is summed where its trips are read.
    """
    counts = trips.groupBy(
        F.col("dispatching_base_num").alias("written"), time_bucket(F.col("pickup_datetime"), "month").alias("pickup_month"), "PULocationID"
    ).agg(F.count("*").alias("trips"), F.count_if(F.col("SR_Flag") == "1").alias("shared"))
    return counts.groupBy(apply_function(F.col("written"), clean).alias("base"), "pickup_month").agg(
        F.sum("trips").alias("trip_count"), F.sum("shared").alias("shared_trips"), F.count_distinct("PULocationID").alias("pickup_zones")
    )


def outer_spaces_and_case(base: str) -> str:
    return base.strip().upper()


def fhv_base_activity(spark: SparkSession, tables_dir: str, clean: Callable[[str], str | None] = outer_spaces_and_case) -> DataFrame:
    """Monthly activity of each for-hire base, whatever the case and outer spaces of its number."""
    return base_activity(T.fhv(spark, tables_dir), clean)


def fhv_base_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded base id, pickup and dropoff dates and zones of every trip."""
    return T.fhv(spark, tables_dir).select(
        base_code(F.col("dispatching_base_num")).alias("base_id"),
        calendar_date(F.col("pickup_datetime")).alias("pickup_date"),
        calendar_date(F.col("dropoff_datetime")).alias("dropoff_date"),
        "PULocationID", "DOLocationID",
    )


def license_trips(spark: SparkSession, tables_dir: str, licence: str = "HV0101") -> DataFrame:
    """Trips of one licence holder (exact match, pushed down to the scan)."""
    return (
        T.fhv(spark, tables_dir)
        .where(F.col("hvfhs_license_num") == F.lit(licence))
        .select("pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID")
    )


def fhv_to_parquet(spark: SparkSession, tables_dir: str, out: str | None = None, mode: str = "errorifexists",
                   files_per_month: int = 24) -> DataFrame:
    """Rewrites each month's trips as ``files_per_month`` evenly sized Parquet files.

    Each monthly file goes to ``out/source_file=NAME`` (so reading ``out`` gives back
    ``source_file``).  The trips are read once; a month's rows are dealt in turn over numbered
    parts, and each part of a month becomes one file.
    """
    out = out or f"{run_folder(spark, 'fhv_to_parquet')}/fhv"
    fhv = T.fhv(spark, tables_dir).where("source_file is not null")
    months = [r[0] for r in fhv.select("source_file").distinct().collect()]
    part = F.pmod(F.monotonically_increasing_id(), F.lit(files_per_month))
    task = (F.array_position(F.lit(months), F.col("source_file")) - 1) * files_per_month + part
    spread = fhv.repartitionById(max(1, len(months) * files_per_month), task.cast("int"))
    spread.select(*FHV_NAMES, "source_file").write.mode(mode).partitionBy("source_file").parquet(out)
    return spark.read.option("basePath", out).parquet(out).select(*FHV_NAMES, F.col("source_file").cast("string"))


# ---------------------------------------------------------------- the same results in DuckDB SQL (for tests)

_ZONE_KEY = "CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+') THEN TRY_CAST(trim(LocationID) AS INTEGER) END"

MAX_DURATION_BY_DAY_SQL = """SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
  MAX((epoch(dropoff_datetime)::BIGINT - epoch(pickup_datetime)::BIGINT) / 60.0) AS max_duration_minutes
FROM (SELECT date_trunc('second', pickup_datetime) AS pickup_datetime, date_trunc('second', dropoff_datetime) AS dropoff_datetime FROM fhv_trips)
GROUP BY 1"""

TOP_DAYS_BY_DURATION_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY max_duration_minutes DESC NULLS LAST, pickup_date) AS INTEGER) AS rank,
  pickup_date, max_duration_minutes FROM ({MAX_DURATION_BY_DAY_SQL})
ORDER BY rank LIMIT 5"""

FHV_BASE_ACTIVITY_SQL = """SELECT upper(trim(dispatching_base_num)) AS base, date_trunc('month', pickup_datetime) AS pickup_month,
  COUNT(*) AS trip_count, COUNT(*) FILTER (WHERE SR_Flag = '1') AS shared_trips, COUNT(DISTINCT PULocationID) AS pickup_zones
FROM fhv_trips GROUP BY ALL"""

TOP_DISPATCH_BASES_SQL = """SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, dispatching_base_num ASC NULLS LAST) AS INTEGER) AS rank,
  dispatching_base_num, trip_count
FROM (SELECT dispatching_base_num, COUNT(*) AS trip_count FROM fhv_trips GROUP BY 1)
ORDER BY rank LIMIT 5"""

TOP_ROUTES_SQL = f"""WITH z AS (SELECT {_ZONE_KEY} AS k, Zone FROM taxi_zones),
r AS (SELECT pu.Zone || ' / ' || dz.Zone AS pu_do_pair FROM fhv_trips f
      LEFT JOIN z pu ON f.PULocationID = pu.k LEFT JOIN z dz ON f.DOLocationID = dz.k),
c AS (SELECT pu_do_pair, COUNT(*) AS trip_count FROM r GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, pu_do_pair ASC NULLS LAST) AS INTEGER) AS rank, pu_do_pair, trip_count
FROM c ORDER BY rank LIMIT 5"""

FHV_BASE_CODES_SQL = """WITH b AS (SELECT *, CASE WHEN regexp_full_match(trim(substr(dispatching_base_num, 2)), '[+-]?[0-9]+')
    THEN TRY_CAST(trim(substr(dispatching_base_num, 2)) AS BIGINT) END AS n FROM fhv_trips)
SELECT CASE WHEN n IS NOT NULL THEN (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END)
    || CASE WHEN length(to_hex(n)) < 3 THEN lpad(lower(to_hex(n)), 3, '0') ELSE lower(to_hex(n)) END END AS base_id,
  CAST(pickup_datetime AS DATE) AS pickup_date, CAST(dropoff_datetime AS DATE) AS dropoff_date, PULocationID, DOLocationID
FROM b"""

FHV_LICENSE_TRIPS_SQL = """SELECT pickup_datetime, dropoff_datetime, PULocationID, DOLocationID
FROM fhv_trips WHERE hvfhs_license_num = 'HV0101'"""

FHV_TO_PARQUET_SQL = """SELECT hvfhs_license_num, dispatching_base_num, pickup_datetime, dropoff_datetime,
  PULocationID, DOLocationID, SR_Flag, source_file FROM fhv_trips"""
