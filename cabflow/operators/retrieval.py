"""Chunking, embedding and nearest-neighbour retrieval over vector tables.

* ``chunk_texts`` cuts texts into consecutive pieces of ``chunk_size`` code points
  with native ``sequence``/``substring`` (no Python per row).
* ``embed_chunks`` runs the caller's embedder over Arrow batches.
* ``top_k_matches`` answers any number of queries in blocks: each block of query
  vectors meets the stored vectors as matrix products over Arrow batches, and a batch
  passes on only its k best per query.
* ``top_k_similar`` scores every stored vector against a few query vectors shipped
  with the plan, and keeps the k best per query with
  ``row_number() <= k``, which Spark runs as a partial group limit in every task
  before the shuffle; a query whose neighbours span the whole store therefore
  moves only k rows per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Query vectors that travel to the tasks together.
QUERY_BLOCK = 4096


def chunk_texts(docs: DataFrame, id_col: str, text_col: str, chunk_size: int = 1000) -> DataFrame:
    """``id, chunk_index, chunk_text`` for each consecutive piece of each text."""
    n = F.ceil(F.char_length(F.col(text_col)) / F.lit(chunk_size)).cast("int")
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    exploded = docs.select(id_col, text_col, F.explode(idx).alias("chunk_index"))
    return exploded.select(
        id_col, F.col("chunk_index").cast("int"),
        F.substring(F.col(text_col), F.col("chunk_index") * chunk_size + 1, chunk_size).alias("chunk_text"),
    )


def embed_chunks(chunks: DataFrame, embedder_factory: Callable, text_col: str = "chunk_text",
                 out: str = "embedding") -> DataFrame:
    """Adds ``embedding array<float>`` from the caller's embedder (built once per task)."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chunks.schema.fields) + f", `{out}` array<float>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        embed = embedder_factory()
        for batch in batches:
            vectors = np.asarray(embed(batch[text_col].tolist()), dtype=np.float32)
            batch[out] = list(vectors)
            yield batch

    return chunks.mapInPandas(run, schema)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def _norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, v: acc + v.cast("double") * v.cast("double")))


def _blocks(queries: DataFrame, id_col: str, vec_col: str) -> Iterator[list[tuple]]:
    """Usable query vectors, ``QUERY_BLOCK`` at a time."""
    block = []
    for q, v in queries.select(id_col, vec_col).where(F.col(vec_col).isNotNull()).toLocalIterator():
        if any(v):
            block.append((q, v))
        if len(block) == QUERY_BLOCK:
            yield block
            block = []
    if block:
        yield block


def top_k_matches(store: DataFrame, queries: DataFrame, k: int, id_cols: tuple[str, ...], vec_col: str,
                  query_id: str = "question_id") -> DataFrame:
    """For each query row, the k stored vectors of highest cosine similarity: query id,
    rank, the columns ``id_cols`` (whole numbers) and score; ties go to the smaller ids.

    Vectors that are null, zero or of another length match nothing.
    """
    spark = store.sparkSession
    schema = f"{query_id} bigint, {', '.join(f'{c} bigint' for c in id_cols)}, score double"
    found = spark.createDataFrame([], schema)
    rows = store.where(F.col(vec_col).isNotNull()).select(*[F.col(c).cast("bigint") for c in id_cols], vec_col)
    for block in _blocks(queries, query_id, vec_col):
        found = found.unionByName(rows.mapInPandas(_best_of_batch(spark.sparkContext.broadcast(block), k, id_cols, vec_col, query_id), schema))
    order = Window.partitionBy(query_id).orderBy(F.desc("score"), *id_cols)
    return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def _best_of_batch(sent, k: int, id_cols: tuple[str, ...], vec_col: str, query_id: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_length: dict[int, list[tuple]] = {}
        for q, v in sent.value:
            by_length.setdefault(len(v), []).append((q, v))
        for batch in batches:
            batch = batch.sort_values(list(id_cols), kind="stable")
            lengths = batch[vec_col].map(len)
            for length, own in by_length.items():
                part = batch[lengths == length]
                vectors = np.array(part[vec_col].tolist(), float).reshape(-1, length)
                norms = np.linalg.norm(vectors, axis=1)
                part, vectors = part[norms > 0], vectors[norms > 0] / norms[norms > 0, None]
                for lo in range(0, len(own), 256):
                    asked = np.array([v for _, v in own[lo:lo + 256]], float)
                    scores = asked / np.linalg.norm(asked, axis=1, keepdims=True) @ vectors.T
                    best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                    out = part[list(id_cols)].iloc[best.ravel()].reset_index(drop=True)
                    out.insert(0, query_id, np.repeat([q for q, _ in own[lo:lo + 256]], best.shape[1]))
                    out["score"] = np.take_along_axis(scores, best, 1).ravel()
                    yield out

    return run


def top_k_similar(store: DataFrame, queries: list[tuple], k: int, id_col: str, vec_col: str,
                  qid: str = "question_id", rank_col: str = "rank") -> DataFrame:
    """For each query, the k stored vectors of highest cosine similarity (ties to the smaller id).

    Stored vectors that are null, of zero norm or of another length are skipped.
    """
    queries = [(q, v) for q, v in queries if v is not None and np.linalg.norm(v) > 0]
    if not queries:
        return store.sparkSession.createDataFrame([], f"{qid} bigint, {rank_col} int, {id_col} bigint, score double")
    q_ids = F.lit([int(q) for q, _ in queries]).cast("array<bigint>")
    q_vecs = F.lit([v for _, v in queries]).cast("array<array<double>>")
    q_norms = F.lit([float(np.linalg.norm(v)) for _, v in queries]).cast("array<double>")
    v = F.col(vec_col).cast("array<double>")
    norm = _norm(v)
    scores = F.transform(
        q_vecs,
        lambda q, i: F.struct(
            F.element_at(q_ids, i + 1).alias(qid),
            F.when(F.size(v) == F.size(q), _dot(v, q) / (norm * F.element_at(q_norms, i + 1))).alias("score"),
        ),
    )
    usable = store.where(F.col(vec_col).isNotNull()).select(id_col, vec_col).where(norm > 0)
    scored = usable.select(id_col, F.explode(scores).alias("s")).select(
        F.col(f"s.{qid}").alias(qid), id_col, F.col("s.score").alias("score")
    ).where(F.col("score").isNotNull())
    w = Window.partitionBy(qid).orderBy(F.desc("score"), F.asc(id_col))
    return scored.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k).select(
        qid, rank_col, id_col, "score"
    )


def assemble_prompts(questions: DataFrame, hits: DataFrame, passages: DataFrame, preamble: str,
                     passage_key: tuple[str, ...] = ("doc_id", "chunk_index"), qid: str = "question_id", question_col: str = "question") -> DataFrame:
    """One prompt per question: the preamble, the retrieved passages in rank order, then the question."""
    ranked = hits.join(passages, list(passage_key), "inner").groupBy(qid).agg(
        F.array_sort(F.collect_list(F.struct("rank", "passage_text"))).alias("ps")
    )
    joined = questions.join(ranked, qid, "left")
    texts = F.transform(F.coalesce(F.col("ps"), F.array().cast("array<struct<rank:int,passage_text:string>>")),
                        lambda p: p["passage_text"])
    prompt = F.concat_ws(
        "\n\n", F.lit(preamble), F.array_join(texts, "\n\n"), F.concat(F.lit("Question: "), F.col(question_col))
    )
    return joined.select(qid, F.col(question_col), F.size(texts).alias("n_passages"), prompt.alias("prompt"))
