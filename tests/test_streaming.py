"""Streaming jobs over folders where files arrive in steps, with stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cabflow import catalog
from cabflow.operators.aggregates import hourly_revenue
from cabflow.sources.green_csv import green_malformed, green_trips
from cabflow.sources.tables import read_table
from cabflow.streaming.dedupe import dedupe_stream
from cabflow.streaming.green_lines import parse_green_stream
from cabflow.streaming.hourly_revenue import maintain_hourly_revenue
from cabflow.streaming.late_revenue import maintain_corrections
from tests.conftest import rows_of


def _drop(df, folder, i):
    df.write.parquet(f"{folder}/part-{i:03d}")


def test_hourly_revenue_survives_restart_and_late_files(spark, small, scratch):
    yellow = read_table(spark, small, "yellow_trips")
    files = sorted(r[0] for r in yellow.select("source_file").distinct().collect())
    src = f"{scratch}/in"
    db, folder = catalog.run_database(spark, "stream_test")
    table, ckpt = f"{db}.hourly", f"{scratch}/ckpt"
    # later files first: every earlier file then arrives "late"
    for i, name in enumerate(reversed(files[:3])):
        _drop(yellow.where(F.col("source_file") == name), src, i)
    maintain_hourly_revenue(spark, f"{src}/*", yellow.schema, table, f"{folder}/t", ckpt)
    for i, name in enumerate(files[3:], start=3):
        _drop(yellow.where(F.col("source_file") == name), src, i)
    maintain_hourly_revenue(spark, f"{src}/*", yellow.schema, table, f"{folder}/t", ckpt)
    out = maintain_hourly_revenue(spark, f"{src}/*", yellow.schema, table, f"{folder}/t", ckpt)  # nothing new
    expected = hourly_revenue(yellow, "tpep_pickup_datetime", dt.datetime(2020, 1, 1))
    assert rows_of(out.select("hour", "zone", "amount", "number_records")) == rows_of(expected)


def test_green_stream_sinks_equal_batch_parse(spark, tiny, scratch):
    lines = read_table(spark, tiny, "green_csv_lines")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    src = f"{scratch}/in"
    args = (f"{src}/*", lines.schema, f"{scratch}/trips", f"{scratch}/bad", f"{scratch}/ckpt")
    _drop(lines.where(F.col("file_name").isin(files[:2])), src, 0)
    parse_green_stream(spark, *args)
    _drop(lines.where(~F.col("file_name").isin(files[:2])), src, 1)
    trips, bad = parse_green_stream(spark, *args)
    assert rows_of(trips) == rows_of(green_trips(lines).select(*trips.columns))
    assert rows_of(bad) == rows_of(green_malformed(lines))


def test_late_and_corrected_trips(spark, scratch):
    manifest = spark.createDataFrame(  # made-up files for the test: January's, February's, then January's again
        [("jan", "yellow", dt.date(2024, 1, 1), dt.datetime(2024, 2, 1)), ("feb", "yellow", dt.date(2024, 2, 1), dt.datetime(2024, 3, 1)),
         ("jan2", "yellow", dt.date(2024, 1, 1), dt.datetime(2024, 4, 1)), ("green", "green", dt.date(2024, 3, 1), dt.datetime(2024, 1, 1))],
        "file_name string, service_type string, period date, published_at timestamp_ntz",
    )

    def trip(name, day, vendor, amount):
        when = dt.datetime.fromisoformat(f"{day} 10:20:00")
        return vendor, when, when, 7, 8, amount, name

    files = {
        "jan": [trip("jan", "2024-01-05", 1, 10.0), trip("jan", "2024-01-05", 1, 12.0), trip("jan", "2024-01-05", None, 5.0), trip("jan", "2024-02-01", 1, 3.0), trip("jan", "2019-01-01", 1, 9.0)],
        "feb": [trip("feb", "2024-01-05", 2, 1.5), trip("feb", "2024-02-01", 1, 4.0), trip("feb", "2024-01-06", 1, 1.0), trip("feb", "2024-03-09", 1, 6.0)],
        "jan2": [trip("jan2", "2024-01-05", 1, 11.0), trip("jan2", "2024-01-05", None, 5.0), trip("jan2", "2024-02-01", 1, 4.0)],
        "unlisted": [trip("unlisted", "2024-01-06", 1, 2.25), trip("unlisted", "2024-02-01", 1, 4.0)],
    }
    schema = "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, total_amount double, source_file string"
    expected = [  # hour's day, late, corrected, first, current, change
        ("01-05", 1, 1, "17.00", "17.50", "0.50"), ("01-06", 1, 0, "0.00", "2.25", "2.25"), ("03-09", 1, 0, "0.00", "6.00", "6.00"),
    ]
    for order in (["jan", "feb", "jan2", "unlisted"], ["unlisted", "jan2", "feb", "jan"], ["feb", "jan", "feb", "unlisted", "jan2"]):
        db, folder = catalog.run_database(spark, "late_test")
        for i, name in enumerate(order):  # each file arrives after a restart, one of them twice
            _drop(spark.createDataFrame(files[name], schema), f"{folder}/in", i)
            out = maintain_corrections(spark, f"{folder}/in/*", spark.createDataFrame([], schema).schema, manifest, db, folder, f"{folder}/ckpt")
        got = [(f"{r.hour:%m-%d}", r.late_trips, r.corrected_trips, str(r.first_amount), str(r.current_amount), str(r.amount_change)) for r in out.orderBy("hour").collect()]
        assert got == expected


def _batches(checkpoint):
    return sum(name.isdigit() for name in os.listdir(f"{checkpoint.removeprefix('file:')}/commits"))


def test_dedupe_takes_small_files_together(spark, tiny, scratch):
    yellow = read_table(spark, tiny, "yellow_trips").limit(50)
    _drop(yellow.repartition(3), f"{scratch}/in", 0)
    dedupe_stream(spark, f"{scratch}/in/*", yellow.schema, f"{scratch}/out", f"{scratch}/ckpt")
    assert _batches(f"{scratch}/ckpt") == 1
