"""Shifts between months against plain Python, on made-up trips."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql.types import StringType, StructField, StructType

from cabflow.plans.drift import CODES, COLUMNS, value_shifts
from cabflow.schemas import YELLOW_SCHEMA


def plain_shift(name, mine, before):
    nulls = [sum(v is None for v in side) / len(side) for side in (mine, before)]
    mine, before = ([v for v in side if v is not None] for side in (mine, before))
    if not mine or not before:
        return *nulls, None
    key = (lambda v: v) if name in CODES else (lambda v: (math.isnan(v), 0 if math.isnan(v) else v))
    values = {key(v) for v in mine + before}
    if name in CODES:
        return *nulls, sum(abs(sum(key(v) == x for v in mine) / len(mine) - sum(key(v) == x for v in before) / len(before)) for x in values) / 2
    return *nulls, max(abs(sum(key(v) <= x for v in mine) / len(mine) - sum(key(v) <= x for v in before) / len(before)) for x in values)


def test_shifts_equal_plain_python(spark):
    pick, kinds = random.Random(6), {f.name: f.dataType.typeName() for f in YELLOW_SCHEMA.fields}
    files = {"jan": 1, "jan2": 1, "feb": 2, "feb2": 2, "apr": 4, "unlisted": None}
    rows = []
    for name, month in files.items():
        for _ in range(40):
            values = {"integer": pick.choice([1, 2, month, None]), "string": pick.choice(["Y", "N", "y", None]), "double": pick.choice([0.5, -2.0, math.nan, float(month or 0), None])}
            rows.append({n: None if k == "timestamp_ntz" else values[k] for n, k in kinds.items()} | {"source_file": name})
    for row in rows:  # one column has values in one month only
        row["tip_amount"] = 1.0 if row["source_file"] == "feb" else None
    trips = spark.createDataFrame([tuple(r.values()) for r in rows], StructType([*YELLOW_SCHEMA.fields, StructField("source_file", StringType())]))
    periods = spark.createDataFrame([(n, dt.date(2024, m, 1)) for n, m in files.items() if m] + [("mar", dt.date(2024, 3, 1))], "file_name string, period date")
    got = {(r.source_file, r.column_name): tuple(r)[2:] for r in value_shifts(trips, periods).collect()}
    assert set(got) == {(f, c) for f in ("feb", "feb2") for c in COLUMNS} and len(COLUMNS) == 16
    for (name, column), found in got.items():
        mine = [r[column] for r in rows if r["source_file"] == name]
        expected = plain_shift(column, mine, [r[column] for r in rows if r["source_file"] in ("jan", "jan2")])
        assert [None if v is None else round(v, 9) for v in found] == [None if v is None else round(v, 9) for v in expected]
