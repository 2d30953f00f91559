"""Link all vectors whose cosine reaches a threshold, by a subspace pigeonhole join.

Unit vectors at cosine c lie 2 - 2c apart in squared distance.  After a random
rotation they are cut into blocks of a few dimensions; at least one block of a linked
pair then holds no more than its proportional share of that distance.  Each block is
range-joined on its own: rows meet if their first coordinates fall into the same or
the next slice, and pairs within the block's share are checked in full, in double
precision.  A pair is counted in the first block that admits it, so no list of all pairs
is ever built; tasks return link counts and a spanning forest.

A slice too large for one task is cut into parts, and each part is sent once for every
part it meets.  Parts are therefore as large as a task's memory allows, and vectors
travel in single precision where that holds their values exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.graphs import connected_components, local_roots, whole_groups
from cabflow.sources.tables import read_table

BLOCKS = 4
TILE_ROWS, TILE_VALUES = 50_000, 3_200_000  # in one part of a slice
HELD_PAIRS = 1 << 20
PLACED = "class_id long, copies long, vector binary, home boolean, slice long"
FOUND = "class_id long, links long, root long"


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors under a fixed random rotation of their space."""
    size = vectors.shape[1]
    turn, _ = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ turn


def _bounds(size: int) -> np.ndarray:
    return np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)


def _budgets(size: int, least: float) -> np.ndarray:
    """Each block's share of the squared distance of a linked pair, with room for rounding."""
    return (2 - 2 * least) * np.diff(_bounds(size)) / size * (1 + 1e-9) + 1e-15


def _place(least: float):
    """Sends each vector to its slice of every block, and as a visitor to the slice below."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sizes = np.diff(np.asarray(lists.offsets))
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                vectors = flat[starts[rows][:, None] + np.arange(size)]
                turned, bounds, budgets = rotated(vectors.astype(float)), _bounds(size), _budgets(size, least)
                raw = pa.array([v.tobytes() for v in vectors], pa.binary())
                for block, budget in enumerate(budgets):
                    at = np.floor(turned[:, bounds[block]] / np.sqrt(budget)).astype(np.int64)
                    for home in (True, False):
                        key = ((size * BLOCKS + block) << 32) + at + (1 << 31) - (not home)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), raw,
                             pa.array(np.full(len(rows), home)), pa.array(key)],
                            names=["class_id", "copies", "vector", "home", "slice"],
                        )

    return place


def _link(least: float):
    """Link counts and local roots within each slice, for the pairs this tile is responsible for."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ("slice", "lo", "hi")):
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                group = table.slice(a, b - a)
                ids, copies, part = (group.column(c).to_numpy() for c in ("class_id", "copies", "part"))
                home = group.column("home").to_numpy()
                size, block = divmod(group.column("slice")[0].as_py() >> 32, BLOCKS)
                raw = b"".join(group.column("vector").to_pylist())
                vectors = np.frombuffer(raw, f"f{len(raw) // (len(ids) * size)}").reshape(-1, size).astype(float)
                lo, hi = group.column("lo")[0].as_py(), group.column("hi")[0].as_py()
                names, at = np.unique(ids, return_inverse=True)
                links, roots = np.zeros(len(ids), np.int64), np.arange(len(names))
                for x, y in _held(_linked_pairs(vectors, home, None if lo == hi else part == hi, block, least)):
                    np.add.at(links, x, copies[y])
                    np.add.at(links, y, copies[x])
                    roots = local_roots(len(names), np.append(at[x], np.arange(len(names))), np.append(at[y], roots))
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(links[some]), pa.array(names[roots][at][some])],
                    names=["class_id", "links", "root"],
                )

    return link


def _held(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs in few large pieces, never many more than ``HELD_PAIRS`` at a time."""
    held, count = [], 0
    for piece in pairs:
        held.append(piece)
        count += len(piece[0])
        if count >= HELD_PAIRS:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _sides(home: np.ndarray, upper: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row sets to compare: of one part all rows, of two parts the one with the other, never two visitors."""
    if upper is None:
        yield np.flatnonzero(home), np.flatnonzero(home)
        yield np.flatnonzero(home), np.flatnonzero(~home)
    else:
        yield np.flatnonzero(home & ~upper), np.flatnonzero(upper)
        yield np.flatnonzero(~home & ~upper), np.flatnonzero(home & upper)


def _linked_pairs(vectors, home, upper, block, least, step=1024):
    """Pairs with the cosine that this block is the first to admit; two visitors meet elsewhere."""
    turned, bounds, budgets = rotated(vectors), _bounds(vectors.shape[1]), _budgets(vectors.shape[1], least)
    norms = np.linalg.norm(vectors, axis=1)
    small = turned[:, bounds[block] : bounds[block + 1]]
    squares, ones = (small**2).sum(1, keepdims=True), np.ones((len(small), 1))
    # One product gives squared distances: x.x + y.y - 2 x.y.
    left = np.hstack([small, squares, ones]).astype(np.float32)
    right = np.hstack([-2 * small, ones, squares]).astype(np.float32)
    for one, other in _sides(home, upper):
        same = np.array_equal(one, other)
        theirs = right[other].T.copy()
        for i in range(0, len(one), step):
            mine = left[one[i : i + step]]
            for j in range(i if same else 0, len(other), step):
                near = mine @ theirs[:, j : j + step]
                rows, columns = np.divmod(np.flatnonzero(near <= budgets[block] + 1e-5), near.shape[1])
                if same and i == j:
                    rows, columns = rows[rows < columns], columns[rows < columns]
                x, y = one[rows + i], other[columns + j]
                for lo in range(0, len(x), 1 << 16):
                    a, b = x[lo : lo + (1 << 16)], y[lo : lo + (1 << 16)]
                    apart = np.add.reduceat((turned[a] - turned[b]) ** 2, bounds[:-1], axis=1) <= budgets
                    cosine = (vectors[a] * vectors[b]).sum(1) / (norms[a] * norms[b])
                    good = apart[:, block] & ~apart[:, :block].any(1) & (cosine >= least)
                    if good.any():
                        yield a[good], b[good]


def _meeting_parts(placed: DataFrame) -> DataFrame:
    """Rows of each slice, sent once for every part of the slice that theirs meets, itself included."""
    size = F.floor(F.shiftright("slice", 32) / BLOCKS)
    tiles = F.ceil(F.greatest(F.count("*") / TILE_ROWS, F.count("*") * size / TILE_VALUES))
    counts = placed.groupBy("slice").agg(tiles.alias("tiles"))
    part = F.pmod(F.xxhash64("class_id"), F.col("tiles"))
    return (
        placed.join(counts, "slice").withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .withColumn("lo", F.least("part", "other")).withColumn("hi", F.greatest("part", "other"))
        .drop("tiles", "other").repartition("slice", "lo", "hi").sortWithinPartitions("slice", "lo", "hi")
    )


def link_similar_vectors(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: how many others it links with, its group's smallest id, and whether it is that one.

    Vectors that are null, empty, zero or hold a null or non-finite component link with
    nothing; those of different lengths do not link either.  Equal vectors are
    compared once and count as many links as there are copies.  Rows that share an id
    share their links; a row without an id links with its equals only.  Other columns
    are ignored; no rows give no rows.
    """
    single = vectors.select(vector_col).schema[0].dataType.simpleString() == "array<float>"
    values = F.col(vector_col).cast("array<float>" if single else "array<double>")
    source = vectors.select(F.col(id_col).cast("long").alias("vec_id"), values.alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = source.withColumn("v", F.when(finite, F.col("v")))
    classes = (
        usable.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")).checkpoint()
    )
    placed = classes.where("class_id is not null").select("class_id", "copies", "v").mapInArrow(_place(least), PLACED)
    found = _meeting_parts(placed).mapInArrow(_link(least), FOUND).checkpoint()
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    of_class = (
        classes.join(links, "class_id", "left").join(groups, F.col("class_id") == F.col("node"), "left")
        .select(F.col("v").alias("value"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "class_id").alias("group_id"))
    )
    component = F.coalesce("group_id", "vec_id")
    return usable.join(of_class, F.col("v") == F.col("value"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, component.isNull()).alias("kept"),
    )


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of all embeddings at cosine 0.95 or more."""
    return link_similar_vectors(read_table(spark, tables_dir, "embeddings"))
