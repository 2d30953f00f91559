"""Column expressions: fingerprints, durations, codes, month ranges, route labels."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from cabflow.functions.codes import base_code, base_code_py
from cabflow.functions.fingerprint import fingerprint_binary, fingerprint_hex
from cabflow.functions.text import id_as_int, route_label
from cabflow.functions.time import month_range, trip_duration


def test_fingerprint_text_and_collision(spark):
    t = dt.datetime(2024, 1, 1, 8, 0, 0)
    df = spark.createDataFrame(
        [(1, t, t, 1, 23, 10.5, 2.0), (1, t, t, 12, 3, 10.5, 2.0), (None, t, None, 5, 6, None, 1.234)],
        "v int, p timestamp_ntz, d timestamp_ntz, pu int, do int, fare double, dist double",
    )
    c = [F.col(n) for n in ["v", "p", "d", "pu", "do", "fare", "dist"]]
    rows = df.select(fingerprint_hex(*c).alias("a"), fingerprint_hex(*c, sep="|").alias("b")).collect()
    assert rows[0]["a"] == rows[1]["a"]          # no separator: (1, 23) and (12, 3) collide
    assert rows[0]["b"] != rows[1]["b"]
    text = "1" + "2024-01-01 08:00:00" * 2 + "123" + "10.50" + "2.00"
    assert rows[0]["a"] == hashlib.md5(text.encode()).hexdigest()
    assert rows[2]["a"] == hashlib.md5(("2024-01-01 08:00:00" + "56" + "1.23").encode()).hexdigest()
    binary = df.select(fingerprint_binary(*c[:5]).alias("x")).first()["x"]
    assert bytes(binary) == hashlib.md5(("1" + "2024-01-01 08:00:00" * 2 + "123").encode()).digest()


def test_duration_on_whole_seconds(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 0, 1, 100000))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    r = df.select(trip_duration(F.col("a"), F.col("b")).alias("s"), trip_duration(F.col("b"), F.col("a"), "minutes").alias("m")).first()
    assert r["s"] == 1 and r["m"] == -1 / 60


def test_base_codes_match_python(spark):
    bases = ["B018", "B021", "B010", "B05000", None, "B00021", "B00012", "b02510 ", "Bxyz", "B"]
    got = [r[0] for r in spark.createDataFrame([(b,) for b in bases], "b string").select(base_code(F.col("b"))).collect()]
    assert got[:5] == ["a/012", "s/015", "e/00a", "e/1388", None]
    assert got[5:7] == ["s/015", "a/00c"]
    assert got == [base_code_py(b) for b in bases]


def test_month_range_inclusive_and_reversed(spark):
    df = spark.createDataFrame([(dt.date(2022, 1, 1), dt.date(2022, 2, 1)), (dt.date(2022, 2, 1), dt.date(2022, 1, 1))], "a date, b date")
    got = [r[0] for r in df.select(F.size(month_range(F.col("a"), F.col("b")))).collect()]
    assert got == [2, 0]


def test_route_label_and_ids(spark):
    df = spark.createDataFrame([("A", "B", " 12"), ("A", None, "x")], "a string, b string, id string")
    rows = df.select(route_label(F.col("a"), F.col("b")), id_as_int(F.col("id"))).collect()
    assert [tuple(r) for r in rows] == [("A / B", 12), (None, None)]
