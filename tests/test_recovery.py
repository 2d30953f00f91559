"""Jobs after interruptions, failed runs, reruns and deliveries with nothing in them."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from cabflow import catalog
from cabflow.operators.retrieval import top_k_matches
from cabflow.plans import api, files
from cabflow.plans.layers import Layers
from tests.conftest import rows_of

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


@pytest.mark.parametrize("done", [0, 1, 2, 3])
def test_a_stopped_partition_swap_loses_nothing_and_a_replay_completes_it(spark, scratch, monkeypatch, done):
    db, folder = catalog.run_database(spark, "swap")
    table = f"{db}.t"
    catalog.create_table(spark, table, [("v", "int"), ("d", "date")], f"{folder}/t", ["d"])
    catalog.append_table(spark, spark.createDataFrame([(1, D1), (2, D2)], "v int, d date"), table)
    new = spark.createDataFrame([(10, D1), (30, D3)], "v int, d date")

    whole = catalog._swap_statements
    monkeypatch.setattr(catalog, "_swap_statements", lambda *a: whole(*a)[:done])
    catalog.replace_partitions(spark, table, "d", new, [D1, D2, D3])
    assert {d for _, d in spark.table(table).collect()} >= {D1}
    monkeypatch.undo()
    catalog.replace_partitions(spark, table, "d", new, [D1, D2, D3])
    assert rows_of(spark.table(table)) == [(10, D1), (30, D3)]


def test_a_good_interval_passes_after_a_failed_one(spark, tiny):
    layers = Layers.create(spark, tiny, "after_failure")
    with pytest.raises(Exception, match="raw_rows_in_interval"):
        layers.run_interval("2031-01-01", "2031-01-02")
    assert layers.run_interval("2024-01-10", "2024-01-12").count() > 0


def test_a_month_without_any_delivery_is_skipped(spark, tiny):
    out = files.land_monthly_files(spark, tiny, start="2024-04", end="2024-04")
    assert {(r.n_rows, r.status) for r in out.collect()} == {(0, "skipped")}


def test_the_api_load_requests_pages_and_a_rerun_appends_again(spark, tmp_path):
    # made-up responses for the test, stored under the names of their requests
    for page, body in enumerate(['[{"Fare_Amt": 2.5}, {"Rate_Code": "1", "Fare_Amt": 3}]', '[{"vendor_name": " V"}]', "[]"], 1):
        (tmp_path / f"trips?page={page}&per_page=1000").write_text(body)
    target = catalog.run_database(spark, "api_twice")
    load = [spark, f"file://{tmp_path}/trips", target]
    assert sorted((r.page, r.position, r.vendor_name, r.Rate_Code, r.Fare_Amt) for r in api.load_api_trips(*load).collect()) == [
        (1, 0, None, None, 2.5), (1, 1, None, "1", 3.0), (2, 0, " V", None, None),
    ]
    assert api.load_api_trips(*load).count() == 6
    (tmp_path / "trips?page=2&per_page=1000").rename(tmp_path / "elsewhere")
    with pytest.raises(Exception, match="No such file"):
        api.load_api_trips(*load)
    assert spark.table(f"{target[0]}.trips").count() == 6
    with pytest.raises(Exception, match="No such file"):
        api.load_api_trips(*load, per_page=10)


def test_every_question_gets_its_matches(spark):
    n = 10_500
    vector = F.array(F.cos("id").cast("float"), F.sin("id").cast("float"))
    store = spark.range(40).select("id", F.col("id").alias("part"), vector.alias("embedding"))
    asked = spark.range(n).select(F.col("id").alias("question_id"), vector.alias("embedding"))
    got = top_k_matches(store, asked, 2, ("id", "part"), "embedding")
    assert got.count() == 2 * n and got.select("question_id").distinct().count() == n
    first = {r.question_id: r.id for r in got.where("rank = 1 and question_id < 40").collect()}
    assert first == {i: i for i in range(40)}


def test_a_local_session_without_a_checkpoint_folder_gets_a_private_one(tmp_path):
    code = (
        "from cabflow.session import local_session, shared_root\n"
        "s = local_session(1, 1); print('ROOT', shared_root(s)); print('SAME', shared_root(s) == shared_root(s))\n"
    )
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.getcwd()}
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert "SAME True" in out.stdout, out.stderr[-500:]
