"""Reports over trips on small made-up rows worked out by hand, and sums that odd amounts must not stop."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cabflow.operators.aggregates import exact_mean, exact_sum, profile_columns
from cabflow.operators.history import value_periods
from cabflow.operators.incremental import difference
from cabflow.operators.quality import CheckFailed, check_queries
from cabflow.operators.under_way import hourly_load
from cabflow.plans import demand
from cabflow.plans.yellow import zone_trend


def test_odd_amounts_stay_in_their_own_group(spark):
    rows = [("ordinary", 0.1)] * 10 + [("ordinary", 0.2)] * 5 + [("nan", math.nan), ("nan", 1.0), ("infinite", math.inf), ("infinite", 5.0)]
    rows += [("huge", 1e20), ("huge", 2.5), ("null", None), ("some", None), ("some", -9_999_999.99), ("large", 1e16), ("large", -1e16)]
    frame = spark.createDataFrame(rows, "g string, x double").repartition(7)
    got = {r.g: r.s for r in frame.groupBy("g").agg(exact_sum(F.col("x")).alias("s")).collect()}
    assert math.isnan(got.pop("nan"))
    assert got == {"ordinary": 2.0, "infinite": math.inf, "huge": 1e20, "null": None, "some": -9_999_999.99, "large": 0.0}
    assert frame.where("g = 'ordinary'").agg(exact_mean(F.col("x"))).first()[0] == 2.0 / 15


def at(text):
    return dt.datetime.fromisoformat(f"2024-01-01 {text}") if len(text) < 12 else dt.datetime.fromisoformat(text)


def test_trips_under_way(spark):
    trips = [
        (at("10:30:00"), at("11:00:00")), (at("10:59:59"), at("11:00:01")), (at("11:00:00"), at("11:30:00")),  # one ends as another begins
        (at("13:15:00"), at("16:30:00")), (at("12:00:00"), at("12:00:00")), (at("12:30:00"), at("12:10:00")), (None, at("12:00:00")), (at("12:00:00"), None),
        (at("1969-12-31 23:59:59.5"), at("1970-01-01 00:00:00")),
    ]
    got = {r.hour: (r.peak, round(r.hours * 3600, 6)) for r in hourly_load(spark.createDataFrame(trips, "a timestamp_ntz, b timestamp_ntz"), "a", "b").collect()}
    assert got == {
        at("10:00:00"): (2, 1801.0), at("11:00:00"): (2, 1801.0), at("13:00:00"): (1, 2700.0), at("14:00:00"): (1, 3600.0),
        at("15:00:00"): (1, 3600.0), at("16:00:00"): (1, 1800.0), at("1969-12-31 23:00:00"): (1, 0.5),
    }


def test_trips_under_way_equal_a_count_of_every_minute(spark):
    pick = random.Random(2)
    spans = [(a, a + pick.randrange(0, 400)) for a in (pick.randrange(3000) for _ in range(120))]
    start = at("00:00:00")
    frame = spark.createDataFrame([(start + dt.timedelta(minutes=a), start + dt.timedelta(minutes=b)) for a, b in spans], "a timestamp_ntz, b timestamp_ntz")
    expected = {}
    for hour in range(60):
        open_at = [sum(a <= m < b for a, b in spans) for m in range(60 * hour, 60 * hour + 60)]
        if any(open_at):
            expected[start + dt.timedelta(hours=hour)] = (max(open_at), round(sum(open_at) / 60, 6))
    assert {r.hour: (r.peak, round(r.hours, 6)) for r in hourly_load(frame, "a", "b").collect()} == expected


def test_zone_trend_fills_dates_without_trips(spark):
    rows = [(7, at("2024-01-01 10:00:00"), 10.0), (7, at("2024-01-01 23:59:59"), 0.05), (7, at("2024-01-08 00:00:00"), 3.0), (9, at("2024-01-03 00:00:00"), -1.0), (8, at("2024-01-10 00:00:00"), 5.0)]
    frame = spark.createDataFrame(rows, "PULocationID int, tpep_pickup_datetime timestamp_ntz, total_amount double")
    got = {(r.zone, r.trip_date.day): r for r in zone_trend(frame, dt.date(2024, 1, 1), dt.date(2024, 1, 9)).collect()}
    assert {zone for zone, _ in got} == {7, 9} and len(got) == 18
    assert (got[7, 1].trip_count, got[7, 1].revenue, got[7, 1].week_change) == (2, Decimal("10.05"), None)
    assert got[7, 2].revenue_7d == 10.05 / 2 and got[7, 7].revenue_7d == pytest.approx(10.05 / 7)
    assert (got[7, 8].revenue_7d, got[7, 8].week_change) == (pytest.approx(3 / 7), Decimal("-7.05"))
    assert (got[9, 9].trip_count, got[9, 9].revenue, got[9, 9].week_change) == (0, 0, Decimal("0.00"))


def test_difference_counts_copies_on_both_sides(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "x int, y string")
    new = spark.createDataFrame([("a", 1), (None, 2), (None, 2), ("d", 4)], "y string, x int")
    got = {tuple(r) for r in difference(old, new).collect()}
    assert got == {(1, "a", 2, 1), (2, None, 1, 2), (3, "c", 1, 0), (4, "d", 0, 1)}
    assert {(r.x, r.y, r.copies_new, r.copies_old) for r in difference(new, old).collect()} == got
    assert difference(old, old).count() == 0


@pytest.mark.parametrize("span", ["1", "int(t / 10)", "t"])
def test_periods_do_not_depend_on_spans(spark, span):
    pick = random.Random(3)
    rows = [(k, t, pick.choice([1, 1, 1, 2, None])) for k in "ab" for t in range(60)]
    expected = []
    for k, t, v in rows:
        if t and expected[-1][2] == v:
            expected[-1][3] += 1
        else:
            expected.append([k, t, v, 1])
    frame = spark.createDataFrame(rows, "k string, t int, v int").repartition(5)
    assert sorted([r.k, r.t, r.v, r.n] for r in value_periods(frame, "k", ["t"], "v", F.expr(span), "n").collect()) == sorted(expected, key=lambda r: r[:2])


def test_own_checks_report_and_stop(spark):
    tables = {"trips": spark.createDataFrame([(1, 5), (2, None)], "id int, fare int")}
    checks = [("two", "SELECT count(*) FROM trips", 2), ("null", "SELECT max(fare) FROM trips WHERE id = 2", 0), ("none", "SELECT id FROM trips WHERE id > 9", 0), ("off", "WITH t AS (SELECT * FROM trips) SELECT sum(id) FROM t", 4)]
    assert [tuple(r) for r in check_queries(spark, tables, checks).collect()] == [("two", 2, 2, True), ("null", 0, None, False), ("none", 0, None, False), ("off", 4, 3, False)]
    with pytest.raises(CheckFailed, match="null: None, expected 0; none: None, expected 0; off: 3, expected 4"):
        check_queries(spark, tables, checks, stop=True)
    assert check_queries(spark, tables, checks[:1], stop=True).count() == 1


def test_profile_counts_values(spark):
    frame = spark.createDataFrame([(1, None), (None, None), (3, "x")], "`a b` int, c string")
    assert [tuple(r) for r in profile_columns(frame).orderBy("position").collect()] == [(1, "a b", "int", 2, 3), (2, "c", "string", 1, 3)]


def test_forecast_uses_only_the_past_and_beats_the_seasonal_mean(spark):
    pick = random.Random(8)
    rows = []
    for day in range(183):  # made-up pickups from October on: mornings in zone 1, few trips in the others
        for zone, busy in ((1, 8), (2, 1), (3, 1)):
            rows += [(zone, dt.datetime(2023, 10, 1) + dt.timedelta(days=day, hours=pick.choice([7, 8, 8, 9, 18]), seconds=1)) for _ in range(pick.randrange(2 * busy + 1))]
    frame = spark.createDataFrame(rows, "PULocationID int, tpep_pickup_datetime timestamp_ntz")
    month = dt.date(2024, 3, 1)
    model, settings = demand.fit_demand(frame, month)
    past, _ = demand.fit_demand(frame.where("tpep_pickup_datetime < '2024-03-01'"), month)
    rates = {(r.zone, r.hour_of_day): r.rate for r in model.collect()}
    assert rates == {(r.zone, r.hour_of_day): r.rate for r in past.collect()} and len(rates) == 72 and min(rates.values()) >= 0
    hours = demand.forecast_hours(model, month).collect()
    assert len({(r.zone, r.hour) for r in hours}) == len(hours) == 3 * 31 * 24
    actual, mean = {}, {}
    for zone, when in rows:
        if when >= dt.datetime(2024, 3, 1):
            actual[zone, when.replace(second=0)] = actual.get((zone, when.replace(second=0)), 0) + 1
        else:
            mean[zone, when.hour] = mean.get((zone, when.hour), 0) + 1 / 152
    errors = [sum((guess(r) - actual.get((r.zone, r.hour), 0)) ** 2 for r in hours) for guess in (lambda r: r.predicted_trips, lambda r: mean.get((r.zone, r.hour.hour), 0))]
    assert errors[0] <= errors[1] and set(settings) == {"prior", "trend"}
    empty, _ = demand.fit_demand(frame.where("false"), month)
    assert empty.count() == 0
