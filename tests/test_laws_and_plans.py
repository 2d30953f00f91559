"""Laws between jobs, tolerances of sketches, retrieval against brute force, and plan shapes."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from cabflow.operators.retrieval import chunk_texts, top_k_similar
from cabflow.plans import approx, forhire, yellow
from cabflow.plans.layers import Layers, in_interval
from cabflow.sources.tables import read_table
from tests.conftest import rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_interval_runs_are_repeatable_and_add_up_to_full_refresh(spark, tiny):
    a, b, c = dt.datetime(2000, 1, 1), dt.datetime(2024, 1, 1), dt.datetime(2031, 1, 1)
    runs = Layers.create(spark, tiny, "law_runs")
    runs.ingest_raw("2023-10-01", "2024-03-31")
    runs.load_lookup()
    runs.stage(a, b)
    first = rows_of(runs.build_report(a, b))
    runs.stage(a, b)                                                   # rerun of the same interval
    assert rows_of(runs.build_report(a, b)) == first
    runs.stage(b, c)
    runs.build_report(b, c)
    full = Layers.create(spark, tiny, "law_full")
    full.ingest_raw("2023-10-01", "2024-03-31")
    full.load_lookup()
    refreshed = full.full_refresh().where(F.col("trip_date").isNotNull())
    assert rows_of(spark.table(runs.report).select(*refreshed.columns)) == rows_of(refreshed)


def test_least_used_zone_counting(spark, tiny):
    literal = {r["Zone"]: r["pickup_count"] for r in yellow.least_used_zones(spark, tiny, k=400).collect()}
    true = {r["Zone"]: r["pickup_count"] for r in yellow.least_used_zones(spark, tiny, k=400, true_counts=True).collect()}
    unused = [z for z, n in true.items() if n == 0]
    assert unused and all(literal[z] == 1 for z in unused)


def test_fare_quantiles_within_rank_tolerance(spark, small):
    fares = read_table(spark, small, "yellow_trips").select("PULocationID", "fare_amount").toPandas()
    got = {r["PULocationID"]: r for r in approx.fare_quantiles(spark, small).collect()}
    for zone, group in fares.groupby("PULocationID"):
        values = np.sort(group["fare_amount"].dropna().to_numpy())
        n = len(values)
        assert got[zone]["n"] == n
        for q, col in ((0.5, "fare_p50"), (0.9, "fare_p90")):
            r = math.ceil(q * n)
            v = got[zone][col]
            lo, hi = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            assert lo <= r + 0.01 * n and hi >= r - 0.01 * n


def test_distinct_routes_and_heavy_zones_within_tolerance(spark, small):
    y = read_table(spark, small, "yellow_trips")
    exact = {r[0]: r[1] for r in y.groupBy(F.date_trunc("month", "tpep_pickup_datetime").cast("timestamp_ntz"))
             .agg(F.count_distinct("PULocationID", "DOLocationID")).collect()}
    for r in approx.distinct_routes(spark, small).collect():
        assert abs(r["routes_estimate"] - exact[r["pickup_month"]]) <= 0.05 * exact[r["pickup_month"]]
    n = y.count()
    counts = {r[0]: r[1] for r in y.groupBy("PULocationID").count().collect()}
    got = {r["PULocationID"]: r["est_count"] for r in approx.heavy_pickup_zones(spark, small).collect()}
    assert all(z in got for z, c in counts.items() if c >= 0.02 * n)
    assert all(counts[z] >= 0.01 * n and abs(c - counts[z]) <= 0.005 * n for z, c in got.items())


def test_top_k_similar_equals_brute_force(spark, small):
    vectors = read_table(spark, small, "embeddings")
    pdf = vectors.toPandas()
    store = pdf[pdf.vec_id >= 5]
    queries = [(int(r.vec_id), [float(x) for x in r.embedding]) for r in pdf[pdf.vec_id < 5].itertuples()]
    got = top_k_similar(vectors.where("vec_id >= 5"), queries, 3, "vec_id", "embedding")
    for qid, q in queries:
        q = np.asarray(q)
        scored = []
        for r in store.itertuples():
            if r.embedding is None or len(r.embedding) != len(q):
                continue
            v = np.asarray(r.embedding, dtype=np.float64)
            if np.linalg.norm(v) == 0:
                continue
            scored.append((-float(v @ q / (np.linalg.norm(v) * np.linalg.norm(q))), int(r.vec_id)))
        best = [vid for _, vid in sorted(scored)[:3]]
        assert [r["vec_id"] for r in got.where(F.col("question_id") == qid).orderBy("rank").collect()] == best
    assert "WindowGroupLimit" in _plan(got)


def test_chunks_rebuild_every_text(spark, tiny):
    docs = read_table(spark, tiny, "documents").select("doc_id", "text")
    chunks = chunk_texts(docs, "doc_id", "text", 1000)
    rebuilt = chunks.groupBy("doc_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk_index", "chunk_text"))), lambda s: s["chunk_text"]), "").alias("text")
    )
    expected = docs.where(F.length("text") > 0)
    assert rows_of(rebuilt) == rows_of(expected)
    assert chunks.agg(F.max(F.length("chunk_text"))).first()[0] <= 1000


def test_fhv_rewrite_has_24_files_per_month_and_refuses_existing(spark, tiny, scratch):
    out = f"{scratch}/fhv"
    forhire.fhv_to_parquet(spark, tiny, out)
    folders = glob.glob(f"{out.replace('file:', '')}/source_file=*")
    assert folders
    for f in folders:
        assert len([p for p in os.listdir(f) if p.endswith(".parquet")]) == 24
    with pytest.raises(Exception):
        forhire.fhv_to_parquet(spark, tiny, out)


def test_an_interval_reads_only_its_own_days(spark, tiny):
    runs = Layers.create(spark, tiny, "pruned")
    runs.ingest_raw("2024-01-01", "2024-01-31")
    runs.load_lookup()
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)  # shows the filters whole
    for table in (runs.raw, runs.staging):
        plan = _plan(in_interval(spark.table(table), "2024-01-10", "2024-01-12"))
        assert re.search(r"PartitionFilters: \[isnotnull\(pickup_date#\d+\), \(pickup_date#\d+ >= 2024-01-10\), \(pickup_date#\d+ <= 2024-01-12\)", plan)
