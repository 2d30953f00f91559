"""CSV files, stacked files with changed columns, and SQL over named tables, on small made-up rows."""

from __future__ import annotations

import glob

import pytest
from py4j.protocol import Py4JJavaError

from pyspark.sql import functions as F

from cabflow.plans import drifting, sql_reports
from cabflow.sources.csv_files import read_csv


def test_csv_as_text_declared_and_inferred(spark, scratch):
    lines = ["id,zone,fare", '1," a ""b"", c",2.5', "x,,3"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(scratch)
    assert [tuple(r) for r in read_csv(spark, scratch).collect()] == [("1", ' a "b", c', "2.5"), ("x", None, "3")]
    assert dict(read_csv(spark, scratch, infer=True).dtypes) == {"id": "string", "zone": "string", "fare": "double"}
    declared = "id int, zone string, fare double"
    assert [r.id for r in read_csv(spark, scratch, schema=declared).collect()] == [1, None]
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(spark, scratch, schema=declared, strict=True).collect()


def trips_database(spark):
    """The database that the first stacking run of the session made."""
    return next(d.name for d in spark.catalog.listDatabases() if "stack_files" in d.name)


def test_files_with_changed_columns_stack(spark, scratch):
    spark.sql("SELECT 1.0D AS Zone, 2.5D AS fare").write.parquet(f"{scratch}/old")
    spark.sql("SELECT 'Y' AS flag, 7L AS zone").write.parquet(f"{scratch}/new")
    spark.createDataFrame([("broken",)], "value string").write.text(f"{scratch}/bad")
    wanted = spark.createDataFrame([], "Zone int, fare double, flag string, nowhere int").schema
    files = {n: f"{scratch}/{n}" for n in ("old", "new", "bad", "absent")}
    trips = drifting.stack_files(spark, files, wanted)
    assert trips.columns == ["Zone", "fare", "flag", "source_file"]
    assert sorted(map(tuple, trips.collect())) == [(1, 2.5, None, "old"), (7, None, "Y", "new")]
    report = spark.table(trips_database(spark) + ".unreadable_files")
    assert sorted(map(tuple, report.collect())) == [("absent", "PATH_NOT_FOUND"), ("bad", "CANNOT_READ_FILE_FOOTER")]
    part = next(p for p in glob.glob(f"{scratch.removeprefix('file:')}/old/part-*.parquet"))
    spark.range(3).selectExpr("id AS zone").write.parquet(f"{scratch}/half")
    with open(f"{scratch.removeprefix('file:')}/half/part-99999.parquet", "wb") as damaged:  # whole but for its data
        data = open(part, "rb").read()
        damaged.write(data[:4] + b"x" * 60 + data[64:])
    trips = drifting.stack_files(spark, {"half": f"{scratch}/half", "new": f"{scratch}/new"}, wanted)
    assert [(r.zone, r.flag, r.source_file) for r in trips.select(F.col("Zone").alias("zone"), "flag", "source_file").collect()] == [(7, "Y", "new")]
    none = drifting.stack_files(spark, {"bad": f"{scratch}/bad"}, wanted)
    assert none.count() == 0 and none.columns == [*wanted.names, "source_file"]


def test_values_are_never_read_as_sql(spark):
    names = spark.createDataFrame([("a' OR 'x' = 'x",), ("b",)], "name string")
    got = sql_reports.query_tables(spark, {"names": names}, "SELECT * FROM names WHERE name = :n", {"n": "a' OR 'x' = 'x"})
    assert [r.name for r in got.collect()] == ["a' OR 'x' = 'x"]
