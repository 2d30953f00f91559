"""Grouped reports.

Money sums are order-independent: each value is split into whole cents (summed as
a 64-bit integer, which is exact) and a residual (zero for values with at most two
decimals, summed as a double).  The result is ``cents / 100 + residual``, which for
cent amounts is the correctly rounded exact sum, whatever the order in which
partitions are combined, at the cost of integer additions.  Values of ten million and
more, infinite ones and NaN are summed as doubles.  Means are that sum divided by the count.  Spark runs the usual partial (map-side) and final
aggregation around one shuffle on the grouping keys.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.time import calendar_date, ntz, time_bucket, trip_duration

EXACT = "decimal(38,10)"

REVENUE_MEASURES = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
    ("congestion_surcharge", "revenue_monthly_congestion_surcharge"),
]
REVENUE_MEANS = [
    ("passenger_count", "avg_monthly_passenger_count"),
    ("trip_distance", "avg_monthly_trip_distance"),
]


def whole_cents(value: Column) -> Column:
    """Whole cents of an ordinary amount, 0 for others: billions of rows of these fit a 64-bit sum."""
    return F.when(F.abs(value) < 1e7, F.rint(value * F.lit(100.0)).cast("bigint")).when(value.isNotNull(), F.lit(0))


def exact_sum(col: Column) -> Column:
    """Order-independent sum of a double column; null when every value is null."""
    value = col.cast("double")
    cents = whole_cents(value)
    residual = value - cents.cast("double") / F.lit(100.0)
    return F.sum(cents).cast("double") / F.lit(100.0) + F.sum(residual)


def exact_mean(col: Column) -> Column:
    """Mean of the non-null values as exact sum / count; null when there are none."""
    return F.try_divide(exact_sum(col), F.count(col).cast("double"))


def monthly_revenue(trips: DataFrame, ts: str = "pickup_datetime", service: str = "service_type") -> DataFrame:
    """Eight sums and two means per pickup zone, month and service."""
    aggs = [exact_sum(F.col(c)).alias(name) for c, name in REVENUE_MEASURES]
    aggs += [exact_mean(F.col(c)).alias(name) for c, name in REVENUE_MEANS]
    return trips.groupBy(
        F.col("PULocationID").alias("revenue_zone"),
        time_bucket(F.col(ts), "month").alias("revenue_month"),
        F.col(service).alias("service_type"),
    ).agg(*aggs)


def hourly_revenue(trips: DataFrame, ts: str, since=None, keys: Iterable[str] = ()) -> DataFrame:
    """``amount`` (sum of totals) and ``number_records`` per ``hour`` and ``zone``.

    ``since`` keeps pickups at or after that instant; null pickups are dropped then.
    """
    if since is not None:
        trips = trips.where(F.col(ts) >= ntz(since))
    return trips.groupBy(
        *keys,
        time_bucket(F.col(ts), "hour").alias("hour"),
        F.col("PULocationID").alias("zone"),
    ).agg(
        exact_sum(F.col("total_amount")).alias("amount"),
        F.count(F.lit(1)).alias("number_records"),
    )


def keyed_reduce(trips: DataFrame, ts: str, since=None) -> DataFrame:
    """Hourly revenue per zone as a keyed reduction: ``hour, zone, revenue, count`` (int count)."""
    out = hourly_revenue(trips, ts, since)
    return out.select(
        "hour", "zone", F.col("amount").alias("revenue"), F.col("number_records").cast("int").alias("count")
    )


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def max_duration_by_day(trips: DataFrame, start: str, end: str, unit: str = "minutes") -> DataFrame:
    """Longest trip per pickup date (durations on whole epoch seconds)."""
    return trips.groupBy(calendar_date(F.col(start)).alias("pickup_date")).agg(
        F.max(trip_duration(F.col(start), F.col(end), unit)).alias(f"max_duration_{unit}")
    )


def count_distinct(df: DataFrame, col: str, name: str) -> DataFrame:
    """Exact number of distinct non-null values."""
    return df.agg(F.count_distinct(F.col(col)).alias(name))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values, null counted as one value."""
    return df.select(col).distinct()


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: position, name, Spark type, non-null count and the row count.

    One aggregation pass computes every count; the result is reshaped with ``stack``.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"__c{i}") for i, f in enumerate(fields)],
    )
    stack_args = ", ".join(
        f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', __c{i}" for i, f in enumerate(fields)
    )
    return counts.selectExpr(
        f"stack({len(fields)}, {stack_args}) as (position, column_name, data_type, non_null)",
        "__rows as row_count",
    ).select(
        F.col("position").cast("int"), "column_name", "data_type",
        F.col("non_null").cast("bigint"), F.col("row_count").cast("bigint"),
    )


def date_span(df: DataFrame, ts: str) -> DataFrame:
    return df.agg(
        F.min(calendar_date(F.col(ts))).alias("start_date"),
        F.max(calendar_date(F.col(ts))).alias("end_date"),
    )


def category_share(df: DataFrame, cond: Column, name: str) -> DataFrame:
    """Percentage of rows meeting a condition (null when there are no rows)."""
    return df.agg(
        F.try_divide(
            F.lit(100.0) * F.count_if(F.coalesce(cond, F.lit(False))).cast("double"),
            F.count(F.lit(1)).cast("double"),
        ).alias(name)
    )
