"""Row fingerprints used to merge monthly loads without duplicates.

Two fingerprints exist:

* ``fingerprint_hex`` - lower-case hex MD5 over seven fields (vendor, both times,
  both zones, fare and distance), so a later fare correction is a new row;
* ``fingerprint_binary`` - the 16 MD5 bytes over the first five fields, so a fare
  correction matches the earlier row and is dropped.

Fields are concatenated without a separator by default (so zones ``(1, 23)`` and
``(12, 3)`` collide); pass ``sep`` to avoid that.  Integers are rendered plain, times
as ``yyyy-MM-dd HH:mm:ss``, measures with exactly two decimals and nulls as empty
text, which makes the digest independent of floating-point formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabflow.functions.text import int_text, money_text, time_text


def _parts(vendor, pickup, dropoff, pu, do, fare=None, distance=None) -> list[Column]:
    parts = [int_text(vendor), time_text(pickup), time_text(dropoff), int_text(pu), int_text(do)]
    if fare is not None:
        parts += [money_text(fare), money_text(distance)]
    return parts


def fingerprint_hex(vendor, pickup, dropoff, pu, do, fare, distance, sep: str = "") -> Column:
    return F.md5(F.concat_ws(sep, *_parts(vendor, pickup, dropoff, pu, do, fare, distance)))


def fingerprint_binary(vendor, pickup, dropoff, pu, do, sep: str = "") -> Column:
    return F.unhex(F.md5(F.concat_ws(sep, *_parts(vendor, pickup, dropoff, pu, do))))


def yellow_fingerprint(sep: str = "") -> Column:
    c = F.col
    return fingerprint_hex(
        c("VendorID"), c("tpep_pickup_datetime"), c("tpep_dropoff_datetime"),
        c("PULocationID"), c("DOLocationID"), c("fare_amount"), c("trip_distance"), sep,
    )


def green_binary_fingerprint(sep: str = "") -> Column:
    c = F.col
    return fingerprint_binary(
        c("VendorID"), c("lpep_pickup_datetime"), c("lpep_dropoff_datetime"),
        c("PULocationID"), c("DOLocationID"), sep,
    )
