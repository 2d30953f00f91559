"""Features of a trip that are known when it begins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.operators.aggregates import whole_cents
from cabflow.plans import trips as T

OUT = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]


def zone_traffic(trips: DataFrame, minutes: int) -> DataFrame:
    """Per zone and pickup time ``at`` (in microseconds): pickups, dropoffs and mean speed in the ``minutes`` before it.

    Events are added up per zone and instant first.  Each instant then goes to its own
    stretch of time and to the next one, so a busy zone is spread over tasks and every time
    still sees all that came before it.  The next stretch begins with the total of what came
    over and takes each instant off when it is no longer recent, so running totals suffice,
    dense traffic costs no more per row, and a task sorts each instant twice at most.
    """
    span = minutes * 60_000_000
    start, end = (F.unix_micros(F.col(c).cast("timestamp")) for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    drive = (end > start) & F.col("trip_distance").isNotNull()

    def event(zone: str, at: Column, pickup: int = 0, dropoff: int = 0, driven: Column = F.lit(False)) -> Column:
        miles, micros = F.when(driven, F.col("trip_distance")), F.when(driven, end - start)
        values = {"zone": F.col(zone), "at": at, "pickup": F.lit(pickup), "dropoff": F.lit(dropoff), "miles": miles, "micros": micros}
        return F.struct(*[value.alias(name) for name, value in values.items()])

    events = F.array(event("PULocationID", start, pickup=1), event("DOLocationID", end, dropoff=1), event("PULocationID", end, driven=drive))
    miles, cents = F.col("miles").cast("double"), whole_cents(F.col("miles").cast("double"))
    finite = F.abs(miles) < float("inf")
    instants = trips.select(F.inline(events)).where("at is not null").groupBy("zone", "at").agg(
        F.sum("pickup").alias("pickups"), F.sum("dropoff").alias("dropoffs"), F.sum("micros").alias("micros"),
        F.sum(cents).alias("cents"), F.sum(F.when(finite, miles - cents / 100.0)).alias("rest"),
        F.count_if(~finite & ~(miles < 0)).alias("endless"), F.count_if(~finite & ~((miles > 0) & ~F.isnan(miles))).alias("below"),
    )
    own = ((F.col("at") - F.pmod("at", F.lit(span))) / span).cast("bigint")
    values = ["pickups", "dropoffs", "micros", "cents", "rest", "endless", "below"]

    def place(home: bool, stretch: Column, at: Column, sign: int) -> Column:
        signed = [(F.col(v) * sign).alias(v) for v in values]
        return F.struct("zone", F.lit(home).alias("home"), stretch.alias("stretch"), at.alias("at"), *signed)

    at = F.col("at")
    placed = instants.select(F.inline(F.array(place(True, own, at, 1), place(False, own + 1, at + span, -1))))
    # A set number is not reduced at run time: these rows are small when shuffled, but several times larger when sorted.
    partitions = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.repartition(partitions, "zone", "stretch")
    in_order = Window.partitionBy("zone", "stretch").orderBy("at")
    before = in_order.rangeBetween(Window.unboundedPreceding, -1)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    came_over = {v: F.coalesce(F.sum(F.when(~F.col("home"), -F.col(v))).over(whole), F.lit(0)) for v in values}
    recent = {v: came_over[v] + F.coalesce(F.sum(v).over(before), F.lit(0)) for v in values}
    # Infinite distances and NaN cannot be taken off a total again, so they are counted.
    odd = F.when(recent["endless"] > 0, float("inf")).otherwise(0.0) + F.when(recent["below"] > 0, float("-inf")).otherwise(0.0)
    return placed.select(
        "zone", "at", "home", "pickups", recent["pickups"].alias("recent_pickups"), recent["dropoffs"].alias("recent_dropoffs"),
        F.try_divide(recent["cents"] / 100.0 + recent["rest"] + odd, recent["micros"] / 3_600_000_000).alias("recent_speed"),
    ).where("home and pickups > 0").drop("home", "pickups")


def trip_traffic_features(spark: SparkSession, tables_dir: str, minutes: int = 60) -> DataFrame:
    """Every yellow trip with the traffic in its pickup zone just before it began."""
    trips = T.yellow(spark, tables_dir).select(*OUT, "trip_distance")
    traffic = zone_traffic(trips, minutes)
    at = F.unix_micros(F.col("tpep_pickup_datetime").cast("timestamp"))
    return trips.join(traffic, (F.col("PULocationID") == F.col("zone")) & (at == F.col("at"))).select(
        *OUT, "recent_pickups", "recent_dropoffs", "recent_speed"
    )


# DuckDB SQL of the same result with the default window.
TRIP_TRAFFIC_FEATURES_SQL = f"""WITH t AS (SELECT DISTINCT PULocationID AS z, tpep_pickup_datetime AS t FROM yellow_trips),
p AS (SELECT z, t, COUNT(y.PULocationID) AS n FROM t LEFT JOIN yellow_trips y ON PULocationID = z AND tpep_pickup_datetime >= t - INTERVAL 1 HOUR AND tpep_pickup_datetime < t GROUP BY ALL),
d AS (SELECT z, t, COUNT(y.DOLocationID) AS n FROM t LEFT JOIN yellow_trips y ON DOLocationID = z AND tpep_dropoff_datetime >= t - INTERVAL 1 HOUR AND tpep_dropoff_datetime < t GROUP BY ALL),
s AS (SELECT z, t, SUM(trip_distance) / (SUM(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3600000000) AS speed
  FROM t JOIN yellow_trips y ON PULocationID = z AND tpep_dropoff_datetime >= t - INTERVAL 1 HOUR AND tpep_dropoff_datetime < t
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND trip_distance IS NOT NULL GROUP BY ALL)
SELECT {", ".join(OUT)}, p.n AS recent_pickups, d.n AS recent_dropoffs, speed AS recent_speed FROM yellow_trips y
JOIN p ON p.z = PULocationID AND p.t = tpep_pickup_datetime JOIN d ON d.z = PULocationID AND d.t = tpep_pickup_datetime
LEFT JOIN s ON s.z = PULocationID AND s.t = tpep_pickup_datetime"""
