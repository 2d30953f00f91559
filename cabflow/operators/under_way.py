"""How many intervals are open at a time: peak and total time per clock hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def hourly_load(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Per clock hour with an open interval: ``hour``, the ``peak`` number open at one instant, and ``hours`` open in all.

    An interval holds its start and not its end; empty and reversed ones, and those that lack a
    time, are left out.

    Starts and ends are added up per instant and then swept hour by hour, each hour from
    what earlier hours left open.  Only the net change of each hour with an event is summed
    in one task; hours between events take the count before them, so a long interval
    costs no more than a short one.
    """
    times = intervals.select(F.unix_micros(F.col(start).cast("timestamp")).alias("a"), F.unix_micros(F.col(end).cast("timestamp")).alias("b"))
    events = times.where("b > a").select(F.explode(F.array(F.struct(F.col("a").alias("at"), F.lit(1).alias("n")), F.struct(F.col("b").alias("at"), F.lit(-1).alias("n")))).alias("e"))
    instants = events.groupBy("e.at").agg(F.sum("e.n").alias("n")).withColumn("hour", F.floor((F.col("at") - F.pmod("at", F.lit(HOUR))) / HOUR))

    sweep = Window.partitionBy("hour").orderBy("at")
    left = (F.col("hour") + 1) * HOUR - F.col("at")
    hours = instants.withColumn("open", F.sum("n").over(sweep)).groupBy("hour").agg(
        F.sum("n").alias("change"), F.max("open").alias("most"), F.min("at").alias("first"),
        F.sum(F.col("n").cast("decimal(20,0)") * left).alias("micros"),
    )
    by_hour = Window.orderBy("hour")
    before = F.coalesce(F.sum("change").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = hours.withColumns({"before": before, "next": F.lead("hour").over(by_hour)})
    # The count before an hour's first event also holds at the start of the hour.
    most = F.when(F.col("first") > F.col("hour") * HOUR, F.greatest("most", F.lit(0))).otherwise(F.col("most"))
    busy = hours.select("hour", (F.col("before") + most).alias("peak"), ((F.col("before") * HOUR + F.col("micros")).cast("double") / HOUR).alias("hours"))
    kept = F.col("before") + F.col("change")
    between = hours.where((kept > 0) & (F.col("next") > F.col("hour") + 1)).select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), kept.alias("peak"), kept.cast("double").alias("hours")
    )
    return busy.where("peak > 0").unionByName(between).select(
        F.timestamp_micros(F.col("hour") * HOUR).cast("timestamp_ntz").alias("hour"), "peak", "hours"
    )
