"""Questions and checks over the yellow trip fact table and the zone lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.text import id_as_int
from cabflow.functions.time import calendar_date, ntz, trip_duration
from cabflow.operators.aggregates import count_distinct, distinct_values, exact_sum, profile_columns, row_count
from cabflow.operators.incremental import difference
from cabflow.operators.quality import Check, check_report
from cabflow.operators.rankings import top_k
from cabflow.operators.under_way import hourly_load
from cabflow.plans import trips as T
from cabflow.schemas import YELLOW_NAMES
from cabflow.sources.tables import read_table

TRIP_KEY = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]


def trips_on_day(spark: SparkSession, tables_dir: str, day: str = "2024-01-15") -> DataFrame:
    """Yellow trips starting on one day: a half-open range on the bare column, so the
    bounds reach the Parquet scan as pushed filters."""
    start = dt.datetime.strptime(day, "%Y-%m-%d")
    end = start + dt.timedelta(days=1)
    y = T.yellow(spark, tables_dir).select("tpep_pickup_datetime")
    n = y.where((F.col("tpep_pickup_datetime") >= ntz(start)) & (F.col("tpep_pickup_datetime") < ntz(end)))
    return n.agg(F.count(F.lit(1)).alias("trip_count")).select(
        F.lit(start.date()).alias("day"), "trip_count"
    )


def longest_trip_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    y = T.yellow(spark, tables_dir)
    return y.agg(
        F.max(trip_duration(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"), "hours")).alias(
            "trip_duration_hours"
        )
    )


def fact_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_count(T.yellow(spark, tables_dir).select(F.lit(1).alias("one")), "n_rows")


def yellow_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_columns(T.yellow(spark, tables_dir))


def count_distinct_zone_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_distinct(T.zones(spark, tables_dir), "Zone", "n_zones")


def distinct_service_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_values(T.zones(spark, tables_dir), "service_zone")


def _pickups_per_zone_row(spark, tables_dir) -> DataFrame:
    """Each zone-lookup row with the number of yellow pickups at its id (null if none).

    Trips are counted per pickup id first (partial aggregation leaves one row per id
    and task), so the join only sees the small count table.
    """
    counts = T.yellow(spark, tables_dir).groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"))
    zones = T.zones(spark, tables_dir).select("LocationID", "Zone", id_as_int(F.col("LocationID")).alias("zone_key"))
    return zones.join(counts, zones["zone_key"] == counts["PULocationID"], "left")


def zone_pickup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per lookup row; zones with no trips (or a non-numeric id) count 0."""
    return _pickups_per_zone_row(spark, tables_dir).select(
        "LocationID", "Zone", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("pickup_count")
    )


def least_used_zones(spark: SparkSession, tables_dir: str, k: int = 5, true_counts: bool = False) -> DataFrame:
    """Zone names with the fewest pickups, counting joined rows as a left join does:
    a zone row without trips adds 1 (``true_counts=True`` adds 0 instead), and ids
    sharing a name add up.  Ties go to the smaller name, null last."""
    rows = _pickups_per_zone_row(spark, tables_dir)
    per_row = F.coalesce(F.col("n"), F.lit(0 if true_counts else 1))
    by_name = rows.groupBy("Zone").agg(F.sum(per_row).cast("bigint").alias("pickup_count"))
    return top_k(by_name, [F.asc("pickup_count"), F.asc_nulls_last("Zone")], k)


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per yellow file: rows whose pickup is in the file's month, before, after, or far out.

    Rows are first counted per file and pickup month (partial aggregation), and only
    those small counts meet the (broadcast) manifest.
    """
    y = T.yellow(spark, tables_dir)
    per_month = y.groupBy(
        "source_file", F.trunc(F.to_date("tpep_pickup_datetime"), "MM").alias("m"),
        (F.col("tpep_pickup_datetime") < ntz(dt.datetime(2023, 10, 1))).alias("early"),
        (F.col("tpep_pickup_datetime") >= ntz(dt.datetime(2024, 4, 1))).alias("late"),
    ).agg(F.count(F.lit(1)).alias("n"))
    manifest = (
        T.monthly_files(spark, tables_dir).select(F.col("file_name").alias("source_file"), "period")
    )
    j = per_month.join(manifest, "source_file", "left")
    period = F.trunc(F.col("period"), "MM")
    n = F.col("n")
    return j.groupBy("source_file", "period").agg(
        F.sum(n).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("m") == period, n)), F.lit(0)).alias("n_in_period"),
        F.coalesce(F.sum(F.when(F.col("m") < period, n)), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum(F.when(F.col("m") > period, n)), F.lit(0)).alias("n_after"),
        F.coalesce(F.sum(F.when(F.col("early") | F.col("late"), n)), F.lit(0)).alias("n_far"),
    ).select(
        "source_file", "period", *[F.col(c).cast("bigint") for c in ["n_rows", "n_in_period", "n_before", "n_after", "n_far"]]
    )


def fare_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips sent again with a different fare, one row per (trip, file, fare, total).

    The table is shuffled once, on the five-column trip key: the per-combination
    counts and the per-trip fare range are both computed inside that partitioning
    (nulls in the key group together, as in a window).  The number of partitions grows
    with the table, so that none outgrows a task's memory.
    """
    y = T.yellow(spark, tables_dir).select(*TRIP_KEY, "source_file", "fare_amount", "total_amount")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 8 * y.rdd.getNumPartitions())
    combos = y.repartition(parts, *[F.col(c) for c in TRIP_KEY]).groupBy(
        *TRIP_KEY, "source_file", "fare_amount", "total_amount"
    ).agg(F.count(F.lit(1)).alias("n_copies"))
    w = Window.partitionBy(*TRIP_KEY)
    ranged = combos.withColumn("_lo", F.min("fare_amount").over(w)).withColumn("_hi", F.max("fare_amount").over(w))
    return ranged.where(F.col("_lo") < F.col("_hi")).drop("_lo", "_hi")


YELLOW_CHECKS = [
    Check("not_null", "VendorID"),
    Check("not_null", "passenger_count"),
    Check("non_negative", "fare_amount"),
    Check("non_negative", "total_amount"),
    Check("positive", "trip_distance"),
    Check("positive", "passenger_count"),
    Check("accepted_values", "payment_type", (1, 2, 3, 4, 5, 6)),
    Check("accepted_values", "RatecodeID", (1, 2, 3, 4, 5, 6)),
    Check("accepted_values", "store_and_fwd_flag", ("Y", "N")),
]


def yellow_column_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine column checks over raw yellow trips, evaluated in one pass."""
    return check_report(T.yellow(spark, tables_dir), YELLOW_CHECKS)


def hourly_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most trips under way at one instant and hours driven, per clock hour; repeats and corrections of a trip count once."""
    trips = T.yellow(spark, tables_dir).select(*TRIP_KEY).distinct()
    return hourly_load(trips, "tpep_pickup_datetime", "tpep_dropoff_datetime").select(
        "hour", F.col("peak").alias("peak_trips"), F.col("hours").alias("trip_hours")
    )


def zone_trend(trips: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Revenue per zone and date, its mean over seven dates and its change on the date a week earlier.

    Trips are summed per zone and date before every zone gets a row for each date from
    ``start`` to ``end``, so the grid is built from the few zones that have trips.
    """
    first, last = F.lit(start), F.lit(end)
    date = calendar_date(F.col("tpep_pickup_datetime"))
    inside = trips.where((F.col("tpep_pickup_datetime") >= ntz(start)) & (F.col("tpep_pickup_datetime") < ntz(end + dt.timedelta(days=1))))
    days = inside.groupBy(F.col("PULocationID").alias("zone"), date.alias("trip_date")).agg(
        F.count("*").alias("trips"), F.round(exact_sum(F.col("total_amount")), 2).try_cast("decimal(18,2)").alias("amount")
    )
    grid = days.select(F.col("zone").alias("of_zone")).distinct().select("of_zone", F.explode(F.sequence(first, last)).alias("date"))
    filled = grid.join(days, F.col("of_zone").eqNullSafe(F.col("zone")) & (F.col("date") == F.col("trip_date")), "left").select(
        F.col("of_zone").alias("zone"), F.col("date").alias("trip_date"), F.coalesce("trips", F.lit(0)).alias("trip_count"),
        F.when(F.col("trips").isNull(), F.lit(0).cast("decimal(18,2)")).otherwise(F.col("amount")).alias("revenue"),
    )
    by_date = Window.partitionBy("zone").orderBy("trip_date")
    week = by_date.rowsBetween(-6, 0)
    return filled.select(
        "*", (F.sum("revenue").over(week).cast("double") / F.count("*").over(week)).alias("revenue_7d"),
        (F.col("revenue") - F.lag("revenue", 7).over(by_date)).cast("decimal(18,2)").alias("week_change"),
    )


def daily_zone_trend(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2023, 10, 1), end: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    return zone_trend(T.yellow(spark, tables_dir), start, end)


def republished_month_diff(
    spark: SparkSession, tables_dir: str, old: str = "yellow_tripdata_2023-11.parquet", new: str = "yellow_tripdata_2023-11_v2.parquet"
) -> DataFrame:
    """Trips that a republished file adds, drops or repeats differently, with their copies in both files."""
    trips = T.yellow(spark, tables_dir)
    return difference(*[trips.where(F.col("source_file") == name).select(*YELLOW_NAMES) for name in (old, new)])


# ---------------------------------------------------------------- the same results in DuckDB SQL (for tests)

_ZONE_KEY = "CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+') THEN TRY_CAST(trim(LocationID) AS INTEGER) END"

TRIPS_ON_DAY_SQL = """SELECT DATE '2024-01-15' AS day, COUNT(*) AS trip_count FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-15 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2024-01-16 00:00:00'"""

LONGEST_TRIP_HOURS_SQL = """SELECT MAX((epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT
  - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) / 3600.0) AS trip_duration_hours FROM yellow_trips"""

FACT_ROW_COUNT_SQL = "SELECT COUNT(*) AS n_rows FROM yellow_trips"

COUNT_DISTINCT_ZONE_NAMES_SQL = "SELECT COUNT(DISTINCT Zone) AS n_zones FROM taxi_zones"

DISTINCT_SERVICE_ZONES_SQL = "SELECT DISTINCT service_zone FROM taxi_zones"

ZONE_PICKUP_COUNTS_SQL = f"""SELECT z.LocationID, z.Zone, COUNT(y.PULocationID) AS pickup_count
FROM (SELECT *, {_ZONE_KEY} AS k FROM taxi_zones) z LEFT JOIN yellow_trips y ON y.PULocationID = z.k
GROUP BY z.LocationID, z.Zone"""

LEAST_USED_ZONES_SQL = f"""WITH c AS (SELECT z.Zone, COUNT(*) AS pickup_count
  FROM (SELECT *, {_ZONE_KEY} AS k FROM taxi_zones) z LEFT JOIN yellow_trips y ON y.PULocationID = z.k GROUP BY z.Zone)
SELECT CAST(row_number() OVER (ORDER BY pickup_count, Zone ASC NULLS LAST) AS INTEGER) AS rank, Zone, pickup_count
FROM c ORDER BY rank LIMIT 5"""

LATE_ARRIVALS_REPORT_SQL = """SELECT y.source_file, m.period, COUNT(*) AS n_rows,
  COUNT(*) FILTER (WHERE tpep_pickup_datetime >= m.period AND tpep_pickup_datetime < m.period + INTERVAL 1 MONTH) AS n_in_period,
  COUNT(*) FILTER (WHERE tpep_pickup_datetime < m.period) AS n_before,
  COUNT(*) FILTER (WHERE tpep_pickup_datetime >= m.period + INTERVAL 1 MONTH) AS n_after,
  COUNT(*) FILTER (WHERE tpep_pickup_datetime < TIMESTAMP '2023-10-01' OR tpep_pickup_datetime >= TIMESTAMP '2024-04-01') AS n_far
FROM yellow_trips y LEFT JOIN monthly_files m ON m.file_name = y.source_file
GROUP BY y.source_file, m.period"""

FARE_CORRECTIONS_SQL = """WITH k AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
  FROM yellow_trips GROUP BY ALL HAVING COUNT(DISTINCT fare_amount) >= 2)
SELECT y.VendorID, y.tpep_pickup_datetime, y.tpep_dropoff_datetime, y.PULocationID, y.DOLocationID,
  y.source_file, y.fare_amount, y.total_amount, COUNT(*) AS n_copies
FROM yellow_trips y JOIN k ON y.VendorID IS NOT DISTINCT FROM k.VendorID
  AND y.tpep_pickup_datetime IS NOT DISTINCT FROM k.tpep_pickup_datetime
  AND y.tpep_dropoff_datetime IS NOT DISTINCT FROM k.tpep_dropoff_datetime
  AND y.PULocationID IS NOT DISTINCT FROM k.PULocationID AND y.DOLocationID IS NOT DISTINCT FROM k.DOLocationID
GROUP BY ALL"""

YELLOW_COLUMN_CHECKS_SQL = """WITH v AS (SELECT
  COUNT(*) FILTER (WHERE VendorID IS NULL) AS a, COUNT(*) FILTER (WHERE passenger_count IS NULL) AS b,
  COUNT(*) FILTER (WHERE fare_amount < 0) AS c, COUNT(*) FILTER (WHERE total_amount < 0) AS d,
  COUNT(*) FILTER (WHERE trip_distance <= 0) AS e, COUNT(*) FILTER (WHERE passenger_count <= 0) AS f,
  COUNT(*) FILTER (WHERE payment_type NOT IN (1,2,3,4,5,6)) AS g, COUNT(*) FILTER (WHERE RatecodeID NOT IN (1,2,3,4,5,6)) AS h,
  COUNT(*) FILTER (WHERE store_and_fwd_flag NOT IN ('Y','N')) AS i FROM yellow_trips)
SELECT c.check, c.column, c.violations, c.violations = 0 AS passed FROM (
  SELECT 'not_null' AS check, 'VendorID' AS column, a AS violations FROM v UNION ALL
  SELECT 'not_null', 'passenger_count', b FROM v UNION ALL
  SELECT 'non_negative', 'fare_amount', c FROM v UNION ALL
  SELECT 'non_negative', 'total_amount', d FROM v UNION ALL
  SELECT 'positive', 'trip_distance', e FROM v UNION ALL
  SELECT 'positive', 'passenger_count', f FROM v UNION ALL
  SELECT 'accepted_values', 'payment_type', g FROM v UNION ALL
  SELECT 'accepted_values', 'RatecodeID', h FROM v UNION ALL
  SELECT 'accepted_values', 'store_and_fwd_flag', i FROM v) c"""


def zone_pair_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup and dropoff zone with their share of the pickup zone and of all trips.

    Shows how many parts a hot pickup zone should be salted into.  Trips are counted per
    pair first, so the zone totals add up a few rows per zone; the total count reads no column.
    """
    trips = read_table(spark, tables_dir, "yellow_trips")
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(F.count("*").alias("trip_count"))
    zone_trips = F.sum("trip_count").over(Window.partitionBy("PULocationID"))
    return pairs.withColumn("zone_trips", zone_trips).select(
        "*", (F.col("trip_count") / F.col("zone_trips")).alias("zone_share"),
        (F.col("trip_count") / trips.agg(F.count("*")).scalar()).alias("total_share"),
    )


ZONE_PAIR_SKEW_REPORT_SQL = """
SELECT PULocationID, DOLocationID, count(*) AS trip_count,
  CAST(sum(count(*)) OVER (PARTITION BY PULocationID) AS bigint) AS zone_trips,
  count(*) / sum(count(*)) OVER (PARTITION BY PULocationID) AS zone_share,
  count(*) / sum(count(*)) OVER () AS total_share
FROM yellow_trips GROUP BY PULocationID, DOLocationID
"""

HOURLY_TRIPS_UNDER_WAY_SQL = f"""WITH t AS (SELECT DISTINCT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b, {", ".join(TRIP_KEY)} FROM yellow_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
h AS (SELECT a, b, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM t),
e AS (SELECT hour, greatest(a, hour) AS moment, 1 AS n FROM h UNION ALL SELECT hour, b, -1 FROM h WHERE b < hour + INTERVAL 1 HOUR),
s AS (SELECT hour, moment, SUM(n) AS n FROM e GROUP BY ALL),
p AS (SELECT hour, SUM(n) OVER (PARTITION BY hour ORDER BY moment) AS open FROM s),
d AS (SELECT hour, SUM(epoch_us(least(b, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(a, hour))) / 3600000000 AS trip_hours FROM h GROUP BY hour)
SELECT hour, CAST(MAX(open) AS BIGINT) AS peak_trips, ANY_VALUE(trip_hours) AS trip_hours FROM p JOIN d USING (hour) GROUP BY hour"""

DAILY_ZONE_TREND_SQL = """WITH y AS (SELECT PULocationID AS zone, CAST(tpep_pickup_datetime AS DATE) AS trip_date, total_amount FROM yellow_trips
  WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2023-10-01' AND DATE '2024-03-31'),
g AS (SELECT zone, CAST(unnest(generate_series(DATE '2023-10-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS trip_date FROM (SELECT DISTINCT zone FROM y)),
d AS (SELECT zone, trip_date, COUNT(total_amount) AS trip_count, CAST(coalesce(SUM(CAST(total_amount AS DECIMAL(38,10))), 0) AS DECIMAL(18,2)) AS revenue
  FROM g LEFT JOIN y USING (zone, trip_date) GROUP BY ALL)
SELECT *, CAST(SUM(revenue) OVER w AS DOUBLE) / COUNT(*) OVER w AS revenue_7d, revenue - lag(revenue, 7) OVER (PARTITION BY zone ORDER BY trip_date) AS week_change
FROM d WINDOW w AS (PARTITION BY zone ORDER BY trip_date ROWS 6 PRECEDING)"""

REPUBLISHED_MONTH_DIFF_SQL = f"""SELECT {", ".join(YELLOW_NAMES)}, COUNT(*) FILTER (WHERE source_file NOT LIKE '%v2%') AS copies_old,
  COUNT(*) FILTER (WHERE source_file LIKE '%v2%') AS copies_new
FROM yellow_trips WHERE source_file IN ('yellow_tripdata_2023-11.parquet', 'yellow_tripdata_2023-11_v2.parquet') GROUP BY ALL HAVING copies_old != copies_new"""
