"""Texts with emoji, very long strings and short benchmark items; tables split in other ways or with clashing columns."""

from __future__ import annotations

import os
import random
import re
import string
import time
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cabflow.llm import decontamination, language_id, secret_scan, sharding, warc
from cabflow.sources.tables import read_table


def test_emoji_between_words_hide_no_passage(spark):
    passage = "Which of the following rivers flows through four capital cities of Europe?"
    docs = spark.createDataFrame([(1, "x y " + passage.replace(" ", " 🎉🚕 ") + " z"), (2, "🎉" * 80)], "doc_id long, text string")
    items = spark.createDataFrame([(5, passage), (6, "🎉" * 30)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.edits) for r in decontamination.find_passages(docs, items).collect()] == [(1, 5, 0)]


def test_short_items_are_found_as_exact_copies(spark):
    texts = ["问题：中国最长的河流是哪一条？", "中国最长的河是什么", "Is it the capital of Peru?", "capital"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "中国最长的河流是哪条"), (2, "最长的河流是哪一条"), (3, "the capital of Peru")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, items).collect()} == {(0, 2)}
    assert {(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, items, least_bytes=10).collect()} == {(0, 2), (2, 3)}


def test_random_keys_of_twelve_characters_are_mostly_found():
    rng, novelty = random.Random(1), secret_scan.Novelty()
    letters = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(letters, k=12)) for _ in range(200)]  # made up for the test
    found = [secret_scan.find_spans(f"please use the secret {key} to log in", novelty)[1] for key in keys]
    assert sum(f == [(22, 3, 34)] for f in found) >= 190
    words = ["Authorization", "configuration", "documentation", "international", "understanding", "nevertheless", "organisation", "relationship"]
    assert not any(secret_scan.find_spans(f"the secret {word} of it", novelty)[1] for word in words)


def test_long_strings_of_sensitive_words_take_time_in_proportion():
    novelty = secret_scan.Novelty()
    took = []
    for size in (20_000, 160_000):
        start = time.perf_counter()
        secret_scan.find_spans("token" * (size // 5) + " end", novelty)
        took.append(time.perf_counter() - start)
    assert took[1] < 30 * took[0] + 0.5
    key = "".join(random.Random(2).choices(string.ascii_letters + string.digits, k=24))  # made up for the test
    text = f"password_for_the_secret_token_{key}"
    assert (text.index("_" + key), 3, len(text)) in secret_scan.find_spans(text, novelty)[1]


def test_language_model_does_not_depend_on_partitions(spark, small):
    docs = read_table(spark, small, "documents")
    one, other = (language_id.train(d, most_docs=300) for d in (docs.coalesce(1), docs.repartition(7)))
    assert (one.weights == other.weights).all() and one.temperature == other.temperature > 0.06


def test_shards_do_not_depend_on_the_type_of_ids(spark):
    tree = sharding.even_tree(regions=2, racks=2, shards=4)
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    long, short = ({r.doc_id: r.shard for r in sharding.assign_shards(d, tree).collect()} for d in (docs, docs.withColumn("doc_id", F.col("doc_id").cast("int"))))
    assert long == short and len(set(long.values())) > 8


def test_records_have_every_mandatory_field():
    for revisit in (False, True):
        head = zlib.decompress(warc.record_bytes(1, "http://a/", b"x", 2 if revisit else None, revisit, "2024-01-01T00:00:00Z"), 31).split(b"\r\n\r\n")[0].decode()
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(re.findall(r"^([\w-]+): ", head, re.M))


def test_pipeline_cleans_tables_with_clashing_columns(spark, small, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a tokenizer")
    docs = read_table(spark, small, "documents").where("doc_id < 400")
    clean = docs.where("lang = 'en' and length(text) > 400").orderBy("doc_id").first()
    item = read_table(spark, small, "benchmark").first().text
    extra = [(9001, clean.text + " 🚕"), (9002, f"{clean.text[:300]} {item} {clean.text[300:600]}"), (9003, "1234 !!"), (None, None)]  # a copy, a leak, no letters, no text
    added = spark.createDataFrame(extra, "doc_id long, text string")
    names = ["_id", "_leak", "_language", "language", "a.b", "count"]
    whole = docs.unionByName(added, allowMissingColumns=True).withColumns({n: F.lit(n) for n in names})
    whole.write.parquet(f"{scratch}/documents.parquet")
    read_table(spark, small, "benchmark").write.parquet(f"{scratch}/benchmark.parquet")
    kept, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, kept, scratch).collect(), whole.schema)
        assert kept.columns == whole.columns
        left[name] = {r.doc_id for r in kept.select("doc_id").collect()}
    assert 9003 not in left["language"] and {9001, 9002} <= left["language"]
    assert 9001 not in left["near-duplicates"] and 9002 in left["near-duplicates"]
    assert 9002 not in left["decontamination"] and left["secrets"] == left["decontamination"]
    pieces = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == left["secrets"]
