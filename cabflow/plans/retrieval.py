"""Document retrieval: chunk and embed documents, find nearest vectors, assemble prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import catalog
from cabflow.functions.embedding import hashing_embedder
from cabflow.operators.retrieval import (
    assemble_prompts as assemble, chunk_texts, embed_chunks, top_k_matches, top_k_similar,
)
from cabflow.sources.tables import read_table

PREAMBLE = "Answer the question using only the passages below."


def embed_documents(spark: SparkSession, tables_dir: str, chunk_size: int = 1000,
                    embedder_factory=hashing_embedder) -> DataFrame:
    """Chunks every document, embeds each chunk and replaces the stored vector table."""
    db, folder = catalog.run_database(spark, "embed_documents")
    return _embed(spark, tables_dir, db, folder, chunk_size, embedder_factory)


def _embed(spark, tables_dir, db, folder, chunk_size, embedder_factory) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    vectors = embed_chunks(chunk_texts(docs, "doc_id", "text", chunk_size), embedder_factory)
    table = catalog.replace_table(vectors, f"{db}.document_vectors", f"{folder}/vectors")
    return spark.table(table)


def retrieve_context(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Top-k stored vectors by cosine for each question vector (``vec_id < 5``)."""
    vectors = read_table(spark, tables_dir, "embeddings")
    questions = [tuple(r) for r in vectors.where(F.col("vec_id") < 5).select("vec_id", "embedding").collect()]
    store = vectors.where(F.col("vec_id") >= 5)
    return top_k_similar(store, questions, k, "vec_id", "embedding")


def assemble_prompts(spark: SparkSession, tables_dir: str, k: int = 3, chunk_size: int = 1000,
                     embedder_factory=hashing_embedder, preamble: str = PREAMBLE) -> DataFrame:
    """Prompts for the benchmark questions from the k most similar document chunks."""
    db, folder = catalog.run_database(spark, "assemble_prompts")
    chunks = _embed(spark, tables_dir, db, folder, chunk_size, embedder_factory)
    questions = read_table(spark, tables_dir, "benchmark").select(
        F.col("item_id").alias("question_id"), F.col("text").alias("question")
    )
    q_vectors = embed_chunks(questions.withColumnRenamed("question", "chunk_text"), embedder_factory)
    hits = top_k_matches(chunks, q_vectors, k, ("doc_id", "chunk_index"), "embedding")
    passages = chunks.select("doc_id", "chunk_index", F.col("chunk_text").alias("passage_text"))
    return assemble(questions, hits, passages, preamble)


# DuckDB SQL for the top-3 neighbours of the question vectors.
RETRIEVE_CONTEXT_SQL = """WITH q AS (SELECT vec_id AS question_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
    WHERE vec_id < 5 AND embedding IS NOT NULL AND list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) > 0),
s AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings WHERE vec_id >= 5 AND embedding IS NOT NULL),
p AS (SELECT q.question_id, s.vec_id,
    list_dot_product(s.v, q.v) / (sqrt(list_dot_product(s.v, s.v)) * sqrt(list_dot_product(q.v, q.v))) AS score
  FROM q JOIN s ON len(s.v) = len(q.v) WHERE list_dot_product(s.v, s.v) > 0)
SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
  vec_id, score FROM p QUALIFY rank <= 3"""
