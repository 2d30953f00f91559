"""Joins against the zone and payment lookups, revenue side-by-side joins and anti joins.

No join carries a broadcast hint: adaptive execution broadcasts a lookup when its
measured size allows it and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.text import id_as_int

def zone_lookup(zones: DataFrame, *cols: str) -> DataFrame:
    """Zones keyed by an integer ``zone_key`` (trimmed decimal ``LocationID``).

    Ids that are not integers (``x``) get a null key and never match.
    """
    return zones.select(id_as_int(F.col("LocationID")).alias("zone_key"), *cols).where(
        F.col("zone_key").isNotNull()
    )


def join_service_revenue(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Full outer join of hourly revenue on ``(hour, zone)``; missing sides stay null."""
    g = green.select(
        "hour", "zone", F.col("amount").alias("green_amount"),
        F.col("number_records").alias("green_number_records"),
    )
    y = yellow.select(
        "hour", "zone", F.col("amount").alias("yellow_amount"),
        F.col("number_records").alias("yellow_number_records"),
    )
    return g.join(y, ["hour", "zone"], "full").select(
        "hour", "zone", "green_amount", "green_number_records", "yellow_amount", "yellow_number_records"
    )


def join_zones(df: DataFrame, zones: DataFrame, on: str = "zone") -> DataFrame:
    """Inner join to the zone lookup, dropping both key columns.

    Rows whose id is missing from the lookup are lost; an id matched by several
    lookup rows yields one row per match.
    """
    lookup = zone_lookup(zones, "Borough", "Zone", "service_zone")
    keep = [df[c] for c in df.columns if c != on]
    # select by reference: a name-based drop is case-insensitive and would also hit `Zone`
    return df.join(lookup, df[on] == lookup["zone_key"], "inner").select(
        *keep, lookup["Borough"], lookup["Zone"], lookup["service_zone"]
    )


def join_payment_names(trips: DataFrame, lookup: DataFrame, code: str = "payment_type") -> DataFrame:
    """Left join adding ``payment_type_name``; unknown codes give null."""
    names = (
        lookup.select(F.col("payment_type_id").alias("_pid"), "payment_type_name")
    )
    return trips.join(names, trips[code] == names["_pid"], "left").drop("_pid")
