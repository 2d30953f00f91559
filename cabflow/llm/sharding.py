"""Assign rows to shards by descending a weighted tree of regions, racks and shards.

At each level every child draws an exponential waiting time from a hash of the row's
key and the child's name, divided by its weight; the shortest wait wins.  Changing a
weight redraws nothing else, so rows move only into or out of subtrees whose weight
changed.  Shards installed later form a new layer with draws of its own: the layer's
weight competes at every level, and rows that it wins go down to the new shards
alone, never from one old shard to another.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cabflow.sources.tables import read_table


@dataclass(frozen=True)
class Shard:
    """A shard's number, its place, its weight and the layer it was installed with."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    layer: int = 0


def even_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """Equal shards numbered from 0, ``shards`` to a rack and ``racks`` to a region."""
    return [
        Shard(i, f"region-{i // (racks * shards)}", f"rack-{i // shards % racks}")
        for i in range(regions * racks * shards)
    ]


def with_new_shard(tree: Sequence[Shard], region: str, rack: str, weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, which takes rows only into itself."""
    layer = max((s.layer for s in tree), default=-1) + 1
    return [*tree, Shard(max((s.number for s in tree), default=-1) + 1, region, rack, weight, layer)]


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard number of a key; a null key is a key like any other."""
    return _descend(key, list(tree), ("region", "rack", "number"), "")


def _descend(key: Column, shards: list[Shard], levels: tuple[str, ...], above: str) -> Column:
    if not levels:
        return F.lit(shards[0].number)
    children: dict[str, list[Shard]] = {}
    for s in shards:
        children.setdefault(f"{above}/{getattr(s, levels[0])}@{s.layer}", []).append(s)
    if len(children) == 1:
        ((name, inside),) = children.items()
        return _descend(key, inside, levels[1:], name)
    draws = {name: _wait(key, name) / sum(s.weight for s in inside) for name, inside in children.items()}
    shortest = F.least(*draws.values())
    chosen = None
    for name, inside in children.items():
        below, won = _descend(key, inside, levels[1:], name), draws[name] == shortest
        chosen = F.when(won, below) if chosen is None else chosen.when(won, below)
    return chosen


def _wait(key: Column, name: str) -> Column:
    """An exponential draw with mean 1, fixed by key and name."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53)))


def assign_shards(
    docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard] | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document with its shard and its slot there, gapless from 0.

    ``size`` is the text's UTF-8 bytes plus 1 (null: 1) and ``text_crc32`` their
    checksum (null: that of no bytes).  ``grown_shard`` is the shard under the
    ``grown`` tree, null without one.  Only the key and the tree decide, so repeated
    rows share a shard but not a slot, and rows with a null id go to one shard.
    Other columns are ignored; no rows give no rows.
    """
    data = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    key = F.col(id_col)
    if isinstance(docs.schema[id_col].dataType, IntegralType):
        key = key.cast("long")  # hashes depend on the type
    placed = docs.select(
        key.alias("doc_id"),
        (F.octet_length(data) + F.lit(1)).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, tree).cast("int").alias("shard"),
        (shard_of(key, grown).cast("int") if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row"),
    )
    return number_rows(placed, "shard", "row", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def number_rows(df: DataFrame, group: str, row: str, name: str) -> DataFrame:
    """Numbers each group's rows from 0 without gaps, however large the group.

    ``row`` is a ``monotonically_increasing_id``.  Rows are ranked within the read
    task they came from, which bounds every window, and start after the rows of the
    group's earlier tasks.  The rows are checkpointed first, so both passes and any
    retry see the same ids.
    """
    kept = df.withColumn("task", F.shiftright(F.col(row), 33)).checkpoint()
    earlier = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = kept.groupBy(group, "task").count().select(
        F.col(group).alias("of"), F.col("task").alias("at"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    rank = F.row_number().over(Window.partitionBy(group, "task").orderBy(row)) - 1
    return (
        kept.withColumn("rank", rank)
        .join(starts, (F.col(group) == F.col("of")) & (F.col("task") == F.col("at")))
        .withColumn(name, (F.col("rank") + F.col("before")).cast("long"))
        .drop("rank", "before", "of", "at", "task", row)
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over 16 shards, and where each would go with a 17th."""
    tree = even_tree(regions=2, racks=2, shards=4)
    return assign_shards(read_table(spark, tables_dir, "documents"), tree, with_new_shard(tree, "region-1", "rack-1"))
