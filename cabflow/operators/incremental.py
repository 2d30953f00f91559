"""Merge strategies as pure functions from (target, batch) to rows.

Writers in ``cabflow.catalog`` apply the results to tables; keeping the logic pure
makes every strategy testable on small frames and lets Catalyst plan the joins.
Key equality follows SQL: a null key column never matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_insert_new(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Batch rows whose key is not in the target; never updates.

    The batch is not deduplicated against itself: two new rows with one key are both
    inserted, as with a ``MERGE ... WHEN NOT MATCHED THEN INSERT``.
    """
    return batch.join(target.select(key), key, "left_anti")


def hashes_in_both(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The 64-bit hashes (``key_hash``) that keys of the target and of the batch share, each once.

    Nothing but hashes is shuffled, which takes a third of what textual keys take.
    """
    ours, theirs = (side.select(F.xxhash64(key).alias("key_hash")) for side in (target, batch))
    return ours.join(theirs.hint("merge"), "key_hash", "left_semi").distinct()  # a whole month is too much to broadcast


def keys_with_hashes(target: DataFrame, hashes: DataFrame, key: str) -> DataFrame:
    """Keys of the target that have one of the hashes, each once.

    With the hashes of ``hashes_in_both`` these are all keys that the batch has too.  A key whose hash alone
    is in the batch may be among them, which does no harm: it equals no key of the batch.
    """
    return target.select(key).join(hashes, F.xxhash64(key) == F.col("key_hash"), "left_semi").distinct()


def earliest_load_rows(rows: DataFrame, key: str, load_order: str) -> DataFrame:
    """Rows that loading in ``load_order`` (one load at a time with ``merge_insert_new``)
    would insert into an empty target: every row of the earliest load holding a key.

    One shuffle on the key; equal to looping over loads, in a single job.
    """
    w = Window.partitionBy(key)
    return rows.withColumn("_first", F.min(load_order).over(w)).where(
        F.col(load_order) == F.col("_first")
    ).drop("_first")


def _has_null(keys: Sequence[str]):
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def _remove_matches(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows matched by no batch row.

    A batch row with a complete key matches target rows with an equal key.  A batch
    row whose key has a null matches no key, only a target row equal to it in every
    column (null-safe), so applying the same batch again changes nothing.
    """
    kept = target.join(batch.where(~_has_null(keys)).select(*keys), list(keys), "left_anti")
    partial = batch.where(_has_null(keys)).select(*target.columns).distinct()
    cond = [kept[c].eqNullSafe(partial[c]) for c in target.columns]
    return kept.join(partial, cond, "left_anti")


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Update-or-insert by a unique key: ``(result, conflicts)``.

    Exact repeats in the batch collapse to one row.  Batch rows whose (non-null) key
    is shared by a different batch row are conflicts: they are returned separately
    and take no part.  The result holds the target rows matching no remaining batch
    row (repeats kept) plus every remaining batch row.
    """
    distinct = batch.distinct()
    counted = distinct.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    conflict = ~_has_null(keys) & (F.col("_n") > 1)
    conflicts = counted.where(conflict).drop("_n")
    remaining = counted.where(~conflict).drop("_n")
    return _remove_matches(target, remaining, keys).unionByName(remaining), conflicts


def delete_insert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Removes every target row sharing a key with the batch, then adds the whole batch."""
    return _remove_matches(target, batch, keys).unionByName(batch)


def difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that two tables do not hold equally often, with ``copies_old`` and ``copies_new``.

    Columns match by name; values must be equal, and null equals null.  Copies are counted
    where they are read and each side is shuffled once, so a row repeated very often is no burden.
    """
    sides = old.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
    counted = sides.groupBy(*old.columns).agg((F.count("*") - F.sum("_new")).alias("copies_old"), F.sum("_new").alias("copies_new"))
    return counted.where("copies_old != copies_new")


def replace_interval(target: DataFrame, batch: DataFrame, ts: str, start, end) -> DataFrame:
    """Target rows outside ``[start, end)`` (null times kept) plus the batch rows inside it.

    An empty batch clears the interval.
    """
    t = F.col(ts)
    inside = (t >= _bound(start)) & (t < _bound(end))
    kept = target.where(~F.coalesce(inside, F.lit(False)))
    return kept.unionByName(batch.where(inside))


def _bound(value):
    """Literal bound; datetimes become zone-free so the comparison reaches the scan."""
    import datetime as _dt

    from cabflow.functions.time import ntz

    if isinstance(value, (_dt.datetime, _dt.date)):
        return ntz(value)
    return F.lit(value)
