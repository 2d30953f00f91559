"""Green CSV line parsing: lenient and strict rules on hand-made lines."""

from __future__ import annotations

import datetime as dt
from cabflow.schemas import GREEN_HEADER
from cabflow.sources.green_csv import classify_green_lines, green_malformed, green_trips

# made-up trip lines for the test
GOOD = "2,2024-01-05 10:00:00,2024-01-05 10:10:00,N,1,74,75,1,1.50,9.30,1.00,0.50,2.00,0.00,,1.00,13.80,1,1,0.00"


def _lines(spark, texts, file_name="green_tripdata_2024-01.csv.gz"):
    return spark.createDataFrame(
        [(file_name, i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string"
    )


def _kinds(spark, texts, strict=False):
    rows = classify_green_lines(_lines(spark, texts), strict=strict).orderBy("line_no").collect()
    return [r["kind"] for r in rows]


def test_lenient_kinds(spark):
    texts = [
        "\ufeff" + GREEN_HEADER,                       # header after a byte-order mark
        GREEN_HEADER,
        "",                                             # blank
        "# a comment line",
        GOOD,
        GOOD.replace("2,2024", "2.0,2024"),             # integral decimal integer
        GOOD.replace("2024-01-05 10:00:00", "2024-01-05T10:00:00"),
        GOOD.replace(",N,", ',"N",'),                   # quoted text
        GOOD + ",",                                     # empty surplus field
        GOOD + ',""',                                   # empty quoted surplus field
        GOOD + ",x",                                    # non-empty surplus field
        GOOD.rsplit(",", 1)[0],                         # truncated (19 fields)
        GOOD.replace("9.30", "n/a"),                    # unparsable money
        GOOD.replace("2,2024", "2.5,2024"),             # non-integral integer
        GOOD.replace("2024-01-05 10:00:00", "2024-02-30 10:00:00"),  # impossible date
    ]
    assert _kinds(spark, texts) == [
        "header", "header", "skip", "skip", "row", "row", "row", "row", "row", "row",
        "bad", "bad", "bad", "bad", "bad",
    ]


def test_strict_kinds(spark):
    texts = [
        GREEN_HEADER, GOOD, "", "# comment", GOOD.replace("2,2024", "2.0,2024"),
        GOOD.replace("2024-01-05 10:00:00", "2024-01-05T10:00:00"), GOOD + ",", GOOD.replace(",N,", ',"N",'),
    ]
    assert _kinds(spark, texts, strict=True) == ["header", "row", "bad", "bad", "bad", "bad", "bad", "row"]


def test_typed_values_and_period(spark):
    row = green_trips(_lines(spark, [GOOD.replace(",N,", ',"N",').replace("2,2024", "2.0,2024")])).first()
    assert row["VendorID"] == 2 and row["store_and_fwd_flag"] == "N"
    assert row["lpep_pickup_datetime"] == dt.datetime(2024, 1, 5, 10, 0, 0)
    assert row["fare_amount"] == 9.30 and row["ehail_fee"] is None
    assert (row["year"], row["month"]) == (2024, 1)


def test_repeats_stay_and_quarantine_keeps_line(spark):
    lines = _lines(spark, [GOOD, GOOD, GOOD.replace("9.30", "n/a")])
    assert green_trips(lines).count() == 2
    bad = green_malformed(lines).collect()
    assert [(r["line_no"], r["line"]) for r in bad] == [(3, GOOD.replace("9.30", "n/a"))]


def test_filter_on_kind_does_not_reparse(spark):
    """A filter on the parse result stays above the parse (no regex in the scan filter)."""
    plan = green_trips(_lines(spark, [GOOD]))._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert all("RLIKE" not in f for f in filters)
