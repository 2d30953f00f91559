"""Compaction changes no row, whenever it is stopped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabflow import catalog
from cabflow.compaction import compact_table, partition_files
from tests.conftest import rows_of


@pytest.fixture
def table(spark):
    """Days 1 to 3 with four, four and one file; day 2 is the largest."""
    db, folder = catalog.run_database(spark, "compaction")
    name = catalog.create_table(spark, f"{db}.trips", [("id", "bigint"), ("note", "string"), ("day", "int")], f"{folder}/trips", ["day"])
    for load in range(4):
        rows = spark.range(300).select((F.col("id") % 100).alias("id"), F.sha2(F.concat("id", F.lit(f"-{load}")), 256).alias("note"), F.when(F.col("id") < 20, 1).otherwise(2).alias("day"))
        catalog.append_table(spark, rows.coalesce(1), name)
    catalog.append_table(spark, spark.sql("SELECT 1L AS id, CAST(NULL AS string) AS note, 3 AS day"), name)
    return name


def test_rows_stay_and_surplus_files_go(spark, table):
    before = rows_of(spark.table(table))
    old = {r.file for r in partition_files(spark, table, "day").collect()}
    assert sorted(map(tuple, compact_table(spark, table, "day").collect())) == [(1, 80, 4, 1), (2, 1120, 4, 1), (3, 1, 1, 1)]
    assert rows_of(spark.table(table)) == before
    now = {r.file for r in partition_files(spark, table, "day").collect()}
    assert {r.file for r in spark.table(f"{table}_replaced_files").collect()} == old - now and len(now) == 3
    assert sorted(map(tuple, compact_table(spark, table, "day").collect())) == [(1, 80, 1, 1), (2, 1120, 1, 1), (3, 1, 1, 1)]
    assert {r.file for r in partition_files(spark, table, "day").collect()} == now  # a second run rewrites nothing


def test_large_partitions_keep_several_files(spark, table):
    size = max(r.size for r in partition_files(spark, table, "day").where("day = 2").collect())
    before = rows_of(spark.table(table))
    report = {r.day: r for r in compact_table(spark, table, "day", target_size=int(size * 1.5)).collect()}
    assert report[1].files_after == 1 < report[2].files_after < report[2].files_before
    assert rows_of(spark.table(table)) == before


def test_a_stopped_run_loses_nothing(spark, table, monkeypatch):
    before = rows_of(spark.table(table))
    statements = catalog._swap_statements

    def stop_halfway(*args):
        yield statements(*args)[0]
        raise KeyboardInterrupt

    monkeypatch.setattr(catalog, "_swap_statements", stop_halfway)
    with pytest.raises(KeyboardInterrupt):
        compact_table(spark, table, "day")
    spark.catalog.refreshTable(table)
    assert rows_of(spark.table(table)) == before
    monkeypatch.undo()
    assert {r.files_after for r in compact_table(spark, table, "day").collect()} == {1}
    assert rows_of(spark.table(table)) == before
