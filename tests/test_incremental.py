"""Merge strategies and partition swaps on small hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabflow import catalog
from cabflow.operators import incremental

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)
SCHEMA = "k int, t timestamp_ntz, v double"


def _df(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_merge_keeps_batch_repeats_and_is_idempotent(spark):
    target = _df(spark, [], "id string, v int")
    batch = _df(spark, [("a", 1), ("a", 1)], "id string, v int")
    once = target.unionByName(incremental.merge_insert_new(target, batch, "id"))
    assert once.count() == 2
    twice = once.unionByName(incremental.merge_insert_new(once, batch, "id"))
    assert twice.count() == 2


def test_earliest_load_rows_equals_loop(spark):
    rows = _df(spark, [("a", 1), ("a", 1), ("a", 2), ("b", 2), ("c", 3), ("b", 3)], "id string, load int")
    got = _rows(incremental.earliest_load_rows(rows, "id", "load"))
    target = _df(spark, [], "id string, load int")
    for load in (1, 2, 3):
        target = target.unionByName(incremental.merge_insert_new(target, rows.where(F.col("load") == load), "id"))
    assert got == _rows(target) == [("a", 1), ("a", 1), ("b", 2), ("c", 3)]


def test_upsert_quarantines_conflicts_and_is_idempotent(spark):
    target = _df(spark, [(1, T0, 1.0), (2, T0, 2.0), (2, T0, 2.0), (None, T0, 9.0)])
    batch = _df(spark, [(1, T0, 10.0), (1, T0, 10.0), (3, T0, 30.0), (3, T0, 31.0), (None, T0, 5.0), (2, None, 7.0)])
    result, conflicts = incremental.upsert(target, batch, ["k", "t"])
    assert _rows(conflicts) == [(3, T0, 30.0), (3, T0, 31.0)]
    expected = sorted([(1, T0, 10.0), (2, T0, 2.0), (2, T0, 2.0), (None, T0, 9.0), (None, T0, 5.0), (2, None, 7.0)], key=str)
    assert _rows(result) == expected
    again, _ = incremental.upsert(result, batch, ["k", "t"])
    assert _rows(again) == expected


def test_delete_insert_idempotent(spark):
    target = _df(spark, [(1, T0, 1.0), (1, T0, 1.5), (2, T0, 2.0)])
    batch = _df(spark, [(1, T0, 10.0), (1, T0, 10.0)])
    once = incremental.delete_insert(target, batch, ["k", "t"])
    assert _rows(once) == [(1, T0, 10.0), (1, T0, 10.0), (2, T0, 2.0)]
    assert _rows(incremental.delete_insert(once, batch, ["k", "t"])) == _rows(once)


def test_replace_interval_bounds_and_empty_batch(spark):
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    target = _df(spark, [(1, start, 1.0), (2, end, 2.0), (3, None, 3.0)])
    empty = _df(spark, [])
    # the row at start is deleted, the row at end and the null time are kept
    assert _rows(incremental.replace_interval(target, empty, "t", start, end)) == sorted(
        [(2, end, 2.0), (3, None, 3.0)], key=str
    )
    batch = _df(spark, [(4, start, 4.0), (5, end, 5.0)])
    assert _rows(incremental.replace_interval(target, batch, "t", start, end)) == sorted(
        [(2, end, 2.0), (3, None, 3.0), (4, start, 4.0)], key=str
    )


def test_partition_swap_rewrites_only_affected_and_drops_emptied(spark):
    db, folder = catalog.run_database(spark, "swap_test")
    table = catalog.create_table(spark, f"{db}.t", [("v", "int"), ("d", "date")], f"{folder}/t", ["d"])
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    catalog.append_table(spark, spark.createDataFrame([(1, d1), (2, d2), (3, d3)], "v int, d date"), table)
    new = spark.createDataFrame([(10, d1), (11, d1)], "v int, d date")
    catalog.replace_partitions(spark, table, "d", new, [d1, d2])
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(3, d3), (10, d1), (11, d1)]
    parts = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect())
    assert parts == ["d=2024-01-01", "d=2024-01-03"]
