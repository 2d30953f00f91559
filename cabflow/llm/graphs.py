"""Groups of linked rows: inside one task in numpy, over a whole table in Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` positions reaches over links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` of every node with links ``(a, b)``; root is its group's smallest node.

    Alternates two steps until every group is a star around its smallest node: link
    the larger neighbours of each node to its smallest neighbour, then the smaller
    ones.  Only links move, each round is checkpointed, and a node with very many
    links is reduced before the shuffle and joined, never gathered in one task.
    Links with a null end and links of a node to itself are left out.
    """
    stars = (
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    )
    while not _are_stars(stars):
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        stars = (
            large.join(lowest, "u")
            .select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
            .select("e.*").where("u != v").distinct().checkpoint()
        )
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )


def _are_stars(links: DataFrame) -> bool:
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up")).unionByName(
        links.select(F.col("v").alias("node"), F.lit(0).alias("up"))
    )
    per_node = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("low"))
    return per_node.where("ups > 1 or (ups = 1 and low = 0)").isEmpty()


def with_tiles(df: DataFrame, group: str, row: str, tiles: Column) -> DataFrame:
    """Splits large groups so that every pair of a group's rows still meets in one ``(group, lo, hi)``.

    ``tiles`` says into how many parts a group is split, by a hash of ``row``; each
    part is sent to meet every other part of its group.  A group of one part is sent once.
    """
    part = F.pmod(F.xxhash64(row), tiles)
    other = F.explode(F.sequence(F.lit(0), tiles.cast("long") - 1))
    return (
        df.withColumn("part", part).withColumn("other", other)
        .withColumn("lo", F.least("part", "other")).withColumn("hi", F.greatest("part", "other"))
        .drop("part", "other").repartition(group, "lo", "hi").sortWithinPartitions(group, "lo", "hi")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...], rows: int = 4096) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches cut between groups, with the rows at which groups begin (and the row count).

    Holds one group and about ``rows`` rows at a time.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for lo in range(0, batch.num_rows, rows):
            held.append(batch.slice(lo, rows))
            table = pa.Table.from_batches(held)
            starts = _starts(table, keys)
            if len(starts) > 1:
                yield table.slice(0, starts[-1]), starts
                held = table.slice(starts[-1]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.append(_starts(table, keys), table.num_rows)


def _starts(table: pa.Table, keys: tuple[str, ...]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for k in keys:
        values = table.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
