"""Traffic before a trip from running totals."""

from __future__ import annotations

import datetime as dt
import re

from cabflow.plans.features import zone_traffic


def test_recent_traffic_is_a_running_total(spark):
    def trip(hour, minute, miles):  # made-up trips of ten minutes for the test
        start = dt.datetime(2024, 1, 1, hour, minute)
        return start, start + dt.timedelta(minutes=10), 1, 1, miles

    rows = [trip(0, 0, float("inf")), trip(0, 30, 2.0), trip(1, 35, 3.0), trip(2, 0, 1.0)]
    frame = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, trip_distance double")
    traffic = zone_traffic(frame, 60)
    got = [tuple(r)[2:] for r in traffic.orderBy("at").collect()]
    assert got == [(0, 0, None), (1, 1, float("inf")), (0, 1, 12.0), (1, 1, 18.0)]
    assert "unboundedpreceding" in traffic._jdf.queryExecution().toString().lower()


def test_an_instant_is_sorted_twice_at_most(spark):
    start = dt.datetime(2024, 1, 1, 8)
    rows = [(start, start + dt.timedelta(minutes=10), 1, 2, 1.0)]  # a made-up trip: three instants
    traffic = zone_traffic(spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, trip_distance double"), 60)
    assert [tuple(r) for r in traffic.select("zone", "recent_pickups", "recent_dropoffs", "recent_speed").collect()] == [(1, 0, 0, None)]
    plan = traffic._jdf.queryExecution().optimizedPlan().toString()
    placed = next(line for line in plan.splitlines() if "Generate inline" in line and "stretch" in line)
    assert placed.count("stretch,") == 2
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)", traffic._jdf.queryExecution().executedPlan().toString())
    assert [("REPARTITION_BY_NUM" in x) for x in shuffles if "stretch" in x] == [True]
