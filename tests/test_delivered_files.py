"""Reading delivered CSV and JSON files without losing a value, and callers' functions, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cabflow.catalog import run_database
from cabflow.functions.apply import apply_function
from cabflow.functions.codes import base_code_py
from cabflow.plans import forhire
from cabflow.schemas import struct
from cabflow.sources.csv_files import files_as_they_are, lay_table_over_csv, narrowest_type, read_csv_by_name
from cabflow.sources.json_files import read_json


def put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with gzip.open(f"{folder}/{name}", "wt", encoding="utf-8", newline="") as f:
        f.write(text)
    return f"{folder}/{name}"


def test_fields_bind_by_name_and_keep_their_values(spark, tmp_path):
    paths = [
        put(tmp_path, "a.csv.gz", 'id,note,at\n1,"a ""b"", c",2024-01-01 00:00:00.000001\n2,,\n3,"", \n'.replace(", \n", ",\n")),
        put(tmp_path, "b.csv.gz", 'at,extra,note,id\n2024-01-02 10:00:00,x," two\nlines \\ ",4\n'),
    ]
    types = struct([("id", "int"), ("note", "string"), ("at", "timestamp"), ("lacking", "double")])
    rows = {r.id: tuple(r)[1:] for r in read_csv_by_name(spark, paths, types).collect()}
    assert rows == {
        1: ('a "b", c', dt.datetime(2024, 1, 1, 0, 0, 0, 1), None, "a.csv.gz"),
        2: (None, None, None, "a.csv.gz"),
        3: ("", None, None, "a.csv.gz"),
        4: (" two\nlines \\ ", dt.datetime(2024, 1, 2, 10), None, "b.csv.gz"),
    }
    text = read_csv_by_name(spark, paths)
    assert dict(text.dtypes) == dict.fromkeys(["id", "note", "at", "extra", "file_name"], "string")
    assert sorted(r.id for r in text.collect()) == ["1", "2", "3", "4"]
    inferred = read_csv_by_name(spark, paths, infer=True)
    assert dict(inferred.dtypes) == {"id": "int", "note": "string", "at": "timestamp_ntz", "extra": "string", "file_name": "string"}
    bad = put(tmp_path, "c.csv.gz", "id,note,at\nnine,,\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_csv_by_name(spark, [bad], types).collect()
    with pytest.raises(ValueError):
        forhire.load_csv_files(spark, paths, "guessed")


@pytest.mark.parametrize("values,expected", [
    (["1", "-20", None], "int"), (["1", "3000000000"], "bigint"), (["1", "2.50"], "double"), (["1", "007"], "string"), (["+1"], "string"),
    (["0.5", "12345678901234567"], "string"), (["99999999999999999999"], "string"), (["NaN"], "string"), ([None], "string"), ([], "string"), (["1", ""], "string"),
    (["2024-01-01 00:00:00", "2024-02-29T23:59:59.123456"], "timestamp_ntz"), (["2023-02-29 00:00:00"], "string"),
])
def test_inferred_types_hold_every_value(spark, values, expected):
    frame = spark.createDataFrame([(v,) for v in values], "v string")
    assert frame.agg(narrowest_type(F.col("v"))).first()[0] == expected


def test_table_shows_the_files_as_they_are(spark, tmp_path):
    db, _ = run_database(spark, "in_place")
    put(tmp_path, "one.csv.gz", "id,fare\n1,2.5\n2,,surplus,fields\n")
    table = lay_table_over_csv(spark, f"{db}.trips", str(tmp_path), struct([("id", "int"), ("fare", "double")]))
    assert sorted(map(tuple, files_as_they_are(spark, table).collect())) == [(1, 2.5, "one.csv.gz"), (2, None, "one.csv.gz")]
    put(tmp_path, "two.csv.gz", "id,fare\n3,1\n")
    put(tmp_path, "one.csv.gz", "id,fare\n9,9\n")
    assert sorted(map(tuple, files_as_they_are(spark, table).collect())) == [(3, 1.0, "two.csv.gz"), (9, 9.0, "one.csv.gz")]


def test_any_function_of_a_caller_works_on_a_column(spark):
    frame = spark.createDataFrame([("B00021",), ("B00021",), (None,), ("x",)], "base string")
    got = frame.select(apply_function(F.col("base"), base_code_py), apply_function(F.col("base"), len, LongType())).collect()
    assert [tuple(r) for r in got] == [("s/015", 6), ("s/015", 6), (None, None), (None, 1)]
    with pytest.raises(PythonException, match="no such base"):
        def fail(value):
            raise ValueError("no such base")
        frame.select(apply_function(F.col("base"), fail)).collect()


def test_bases_are_grouped_as_the_caller_cleans_them(spark):
    day = dt.datetime(2024, 1, 31, 23)
    rows = [("B1", day, 5, "1"), ("b1 ", day, 5, None), ("B1", day + dt.timedelta(hours=2), None, "1"), (None, day, 7, "0"), ("c2", day, 8, None)]
    frame = spark.createDataFrame(rows, "dispatching_base_num string, pickup_datetime timestamp_ntz, PULocationID int, SR_Flag string")
    january, february = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    got = {tuple(r) for r in forhire.base_activity(frame, forhire.outer_spaces_and_case).collect()}
    assert got == {("B1", january, 2, 1, 1), ("B1", february, 1, 1, 0), (None, january, 1, 0, 1), ("C2", january, 1, 0, 1)}
    got = {tuple(r) for r in forhire.base_activity(frame, lambda base: None if base == "c2" else "all").collect()}
    assert got == {("all", january, 2, 1, 1), ("all", february, 1, 1, 0), (None, january, 2, 0, 2)}


def test_whole_json_documents(spark, tmp_path):
    put(tmp_path, "d.json.gz", '[\n {"a": 1},\n {"a": 2,\n "b": null}\n]')
    assert sorted(r.a for r in read_json(spark, str(tmp_path), whole_files=True).collect()) == [1, 2]
