"""Compress vectors to short codes: one codebook entry for each part of a vector.

Components become whole numbers and vectors are cut into equal parts, so that all sums
and distances are exact and the codebooks do not depend on how the rows are spread.

A task remembers which entries matter where.  It hashes the coarse grid cell of a part;
for a new cell it compares the least and the greatest distance of each entry to the
cell's box and keeps the entries that no other one beats everywhere in it.  Only those
are evaluated for the parts that fall into the cell.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import run_folder
from cabflow.sources.tables import read_table

CELL = 256
MOST_CELLS = 200_000
#: Whole-number components are held within this distance of zero, so that distances fit 64 bits.
FURTHEST = 1 << 27


class NearestEntry:
    """Finds the nearest entry of one codebook (rows of whole numbers) for many parts at once."""

    def __init__(self, book: np.ndarray, cell: int = CELL):
        self.book, self.cell = book, cell
        self.known: dict[bytes, bytes] = {}

    def candidates(self, parts: np.ndarray) -> np.ndarray:
        """For each part, which entries can be nearest to some point of its cell."""
        cells = parts // self.cell
        keys = cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel().tolist()
        if len(self.known) > MOST_CELLS:
            self.known = {}
        new = {key: row for row, key in enumerate(keys) if key not in self.known}
        if new:
            low = cells[list(new.values())][:, None] * self.cell
            high = low + self.cell - 1
            nearest = ((np.clip(self.book, low, high) - self.book) ** 2).sum(2)
            farthest = (np.maximum(np.abs(self.book - low), np.abs(high - self.book)) ** 2).sum(2)
            useful = nearest <= farthest.min(1, keepdims=True)
            self.known.update(zip(new, map(np.ndarray.tobytes, useful), strict=True))
        return np.frombuffer(b"".join(map(self.known.__getitem__, keys)), bool).reshape(len(parts), len(self.book))

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each part's nearest entry, the lower one of equals, and its squared distance."""
        rows, entries = np.nonzero(self.candidates(parts))
        distances = np.full((len(parts), len(self.book)), np.iinfo(np.int64).max)
        distances[rows, entries] = ((parts[rows] - self.book[entries]) ** 2).sum(1)
        best = distances.argmin(1)
        return best, distances[np.arange(len(parts)), best]


def _whole_numbers(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down, as rows x parts x components."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore"):
        whole = np.clip(np.floor(values * float(scale)), -FURTHEST, FURTHEST).astype(np.int64)
    return whole.reshape(len(vectors), parts, len(whole) // max(1, len(vectors) * parts))


def _usable(rows: DataFrame, parts: int) -> DataFrame:
    """Rows whose vector ``v`` has finite components only, filled up with zeros to equal parts."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    missing = F.pmod(-F.size("v"), F.lit(parts))
    return rows.where(finite & (F.size("v") > 0)).withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), missing)))


def train_codebooks(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
    parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
) -> np.ndarray:
    """One codebook for each part position, as parts x entries x components.

    Codebooks begin as the parts of the vectors with the smallest ids.  Each round
    assigns the parts of all vectors to their nearest entries and moves every entry to the
    rounded-down mean of its parts; an unused one stays.  Only the sums of each entry
    reach the driver.

    Vectors that are null or empty or hold null or infinite components do not take part.
    Vectors are filled up with zeros to equal parts; then those of another length than the
    first do not take part either.  Fewer vectors than entries give as many entries; none give none.
    """
    rows = _usable(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")), parts)
    order = F.col("id").asc_nulls_last(), F.col("v")
    first = rows.orderBy(*order).select("v").first()
    if first is None:
        return np.empty((parts, 0, 0), np.int64)
    rows = rows.where(F.size("v") == len(first.v))
    seeds = [r.v for r in rows.orderBy(*order).select("v").limit(entries).collect()]
    books = _whole_numbers(pa.array(seeds), parts, scale).transpose(1, 0, 2)
    sums = [f"s{i}" for i in range(books.shape[2])]
    schema = ", ".join(["part int", "entry int", "n long", *[f"{s} long" for s in sums]])
    for _ in range(rounds):
        found = rows.select("v").mapInArrow(_entry_sums(books, scale), schema)
        totals = found.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(s) for s in sums]).collect()
        books = books.copy()
        for part, entry, n, *total in totals:
            books[part, entry] = [t // n for t in total]
    return books


def _entry_sums(books: np.ndarray, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts and component sums of the parts nearest to each entry, one row an entry and task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntry(book) for book in books]
        counts, totals = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            whole = _whole_numbers(batch.column(0), len(books), scale)
            for part, finder in enumerate(finders):
                best, _ = finder.find(whole[:, part])
                counts[part] += np.bincount(best, minlength=len(finder.book))
                np.add.at(totals[part], best, whole[:, part])
        part, entry = np.nonzero(counts)
        columns = [part.astype(np.int32), entry.astype(np.int32), counts[part, entry], *totals[part, entry].T]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in columns], names=["part", "entry", "n", *[f"s{i}" for i in range(books.shape[2])]]
        )

    return add


def encode_vectors(
    vectors: DataFrame, books: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding",
    label_col: str = "label", scale: int = 4096,
) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits a part) and ``error``, the squared distance to what the code stands for.

    Only vectors that could have trained the codebooks have a code and a row.  Repeated rows
    and null ids are encoded as they are; other columns are ignored.  At most 256 entries fit a code.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntry(book) for book in books]
        for batch in batches:
            whole = _whole_numbers(batch.column(2), len(books), scale)
            found = [finder.find(whole[:, part]) for part, finder in enumerate(finders)]
            codes = np.column_stack([best for best, _ in found]).astype(np.uint8)
            errors = np.sum([error for _, error in found], axis=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)],
                names=["vec_id", "label", "code", "error"],
            )

    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}, code string, error long"
    if not books.size:
        return rows.sparkSession.createDataFrame([], schema)
    return _usable(rows, len(books)).where(F.size("v") == len(books) * books.shape[2]).mapInArrow(encode, schema)


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def coded_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, and the errors summed over each label."""
    vectors = read_table(spark, tables_dir, "embeddings")
    books = train_codebooks(vectors)
    at = run_folder(spark, "vector-codes")
    encode_vectors(vectors, books).write.parquet(at)
    codes = spark.read.parquet(at)
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")
    )
