"""Forecast of yellow pickups per zone and hour, for placing cabs."""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow import catalog
from cabflow.functions.time import ntz, time_bucket
from cabflow.plans import trips as T

HISTORY_MONTHS = 5
#: How many trips of the city's pattern a zone's own hour must outweigh, and how far to follow the latest month's level.
PRIORS = (0.0, 3.0, 10.0, 30.0, 100.0, 300.0, 1000.0, 1e9)
TRENDS = (0.0, 0.5, 1.0)


def months_before(month: dt.date, n: int) -> dt.date:
    """The first day of the month ``n`` months earlier."""
    at = month.year * 12 + month.month - 1 - n
    return dt.date(at // 12, at % 12 + 1, 1)


def _rate(count: Column, days: int, level: float, prior: float) -> Column:
    """Trips a day in a zone's hour: its own count, drawn to what the zone would have in the city's pattern.

    A cell with few trips says little and follows the pattern; a busy one keeps its count.
    """
    of_zone, of_hour = F.sum(count).over(Window.partitionBy("zone")), F.sum(count).over(Window.partitionBy("hour_of_day"))
    usual = F.coalesce(F.try_divide(of_zone * of_hour, F.sum(count).over(Window.partitionBy(F.lit(1)))), F.lit(0.0))
    return F.coalesce(F.try_divide((count + prior) * usual, usual + prior), count) * (level / days)


def fit_demand(trips: DataFrame, month: dt.date) -> tuple[DataFrame, dict[str, float]]:
    """``zone``, ``hour_of_day`` and ``rate``, the trips expected in that hour of a day of ``month``, and the chosen settings.

    Only trips before ``month`` count.  How strongly to smooth and to follow the trend is
    chosen by forecasting the last month of the history from those before it.
    Everything after the first count works on one row per zone and hour of the day.
    """
    starts = [months_before(month, n) for n in range(HISTORY_MONTHS, -1, -1)]
    pickup = F.col("tpep_pickup_datetime")
    past = trips.where((pickup >= ntz(starts[0])) & (pickup < ntz(month)))
    counts = past.groupBy(F.col("PULocationID").alias("zone"), F.hour(pickup).alias("hour_of_day")).agg(
        F.count_if(pickup < ntz(starts[-3])).alias("early"), F.count_if((pickup >= ntz(starts[-3])) & (pickup < ntz(starts[-2]))).alias("late"),
        F.count_if(pickup >= ntz(starts[-2])).alias("last"),
    )
    hours = counts.select("zone").distinct().withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    cells = hours.join(counts, ["zone", "hour_of_day"], "left").na.fill(0, ["early", "late", "last"])
    early, late, last = cells.agg(F.sum("early"), F.sum("late"), F.sum("last")).first()
    days = [(b - a).days for a, b in zip([starts[0], *starts[-3:-1]], starts[-3:], strict=True)]

    def level(months: int, latest: int | None, latest_days: int, all_trips: int, all_days: int, trend: float) -> float:
        return (latest / latest_days / (all_trips / all_days)) ** trend if latest and months > 1 else 1.0

    # The error's part that depends on the forecast: days x rate^2 - 2 x rate x trips.
    known = F.col("early") + F.col("late")
    settings = list(product(PRIORS, TRENDS))
    tried = []
    for i, (prior, trend) in enumerate(settings):
        factor = level(HISTORY_MONTHS - 1, late, days[1], (early or 0) + (late or 0), days[0] + days[1], trend)
        tried.append(_rate(known, days[0] + days[1], factor, prior).alias(f"r{i}"))
    rates = cells.select("last", *tried)
    errors = rates.agg(*[F.sum(days[2] * F.col(f"r{i}") ** 2 - 2 * F.col(f"r{i}") * F.col("last")) for i in range(len(settings))]).first()
    prior, trend = min(zip(errors, settings, strict=True), key=lambda e: (e[0] is None, e[0]))[1]
    factor = level(HISTORY_MONTHS, last, days[2], (early or 0) + (late or 0) + (last or 0), sum(days), trend)
    model = cells.select("zone", "hour_of_day", _rate(known + F.col("last"), sum(days), factor, prior).alias("rate"))
    return model, {"prior": prior, "trend": trend}


def forecast_hours(model: DataFrame, month: dt.date) -> DataFrame:
    """``zone``, ``hour`` and ``predicted_trips`` for every hour of the month."""
    end = months_before(month, -1) - dt.timedelta(days=1)
    dates = model.withColumn("date", F.explode(F.sequence(F.lit(month), F.lit(end))))
    hour = F.timestamp_seconds(F.unix_date("date").cast("bigint") * 86400 + F.col("hour_of_day") * 3600).cast("timestamp_ntz")
    return dates.select("zone", hour.alias("hour"), F.col("rate").alias("predicted_trips"))


def forecast_zone_demand(spark: SparkSession, tables_dir: str, month: dt.date = dt.date(2024, 3, 1)) -> DataFrame:
    """Forecast and actual pickups of every zone and hour of a month; the fitted model stays in the table ``demand_model``."""
    trips = T.yellow(spark, tables_dir).select("PULocationID", "tpep_pickup_datetime")
    db, folder = catalog.run_database(spark, "forecast_zone_demand")
    model, settings = fit_demand(trips, month)
    kept = model.withColumns({"month": F.lit(month)} | {name: F.lit(value) for name, value in settings.items()})
    saved = spark.table(catalog.replace_table(kept, f"{db}.demand_model", f"{folder}/demand_model"))
    pickup = F.col("tpep_pickup_datetime")
    actual = trips.where((pickup >= ntz(month)) & (pickup < ntz(months_before(month, -1)))).groupBy(
        F.col("PULocationID").alias("zone"), time_bucket(pickup, "hour").alias("hour")
    ).agg(F.count("*").alias("actual_trips"))
    return forecast_hours(saved.select("zone", "hour_of_day", "rate"), month).join(actual, ["zone", "hour"], "left").select(
        "zone", "hour", F.coalesce("actual_trips", F.lit(0)).alias("actual_trips"), "predicted_trips"
    )
