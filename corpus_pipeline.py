"""Clean a corpus and pack it for training: language, near-duplicates, benchmarks, secrets, sequences.

Each stage takes ``(spark, docs, tables_dir)``; its result is written and read back as
the next stage's documents, so a lost executor repeats one stage at most.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.decontamination import find_passages
from cabflow.llm.language_id import UNKNOWN, identify, train
from cabflow.llm.near_duplicates import group_near_duplicates
from cabflow.llm.packing import pack_documents
from cabflow.llm.secret_scan import redact_secrets
from cabflow.session import run_folder
from cabflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters, null texts included, and those whose language stays unclear."""
    found = "language"
    while found in docs.columns:
        found += "_"
    judged = docs.withColumn(found, identify(train(docs), spark, F.col("text")))
    return judged.where((F.col(f"{found}.lang") != UNKNOWN) & (F.col(f"{found}.score") >= 0.5)).drop(found)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Equal rows with one id become one row; rows without an id stay, as do null and empty texts.
    """
    groups = group_near_duplicates(docs).checkpoint()
    dropped = groups.where("not kept").select("doc_id")
    kept = docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
    repeated = groups.where("kept").groupBy("doc_id").count().where("count > 1")
    once = kept.join(repeated, docs["doc_id"] == repeated["doc_id"], "left_anti")
    return once.unionByName(kept.join(repeated, docs["doc_id"] == repeated["doc_id"], "left_semi").distinct())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark; rows without an id or text stay."""
    leaks = find_passages(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["doc_id"], "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps every document and replaces the secrets in its text."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deals the tokens of the remaining documents into sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed pieces."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        at = f"{folder}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(at)
        docs = spark.read.parquet(at)
    return docs
