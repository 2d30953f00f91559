"""Top-k and bottom-k rankings with deterministic tie-breaks.

Every ranking here is a global top-k over an already aggregated table, written as
``orderBy(...).limit(k)`` so Spark plans it as ``TakeOrderedAndProject``: each task
keeps only its k best rows and one final merge picks the answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows by ``order``, with ``rank`` 1..k in that order."""
    best = df.orderBy(*order).limit(k)
    # a single-partition window over at most k rows numbers them
    return best.withColumn(
        rank_name, F.row_number().over(Window.orderBy(*order)).cast("int")
    ).select(rank_name, *df.columns)


def first_per_group(df: DataFrame, keys: Sequence, order: Sequence[Column], rank_name: str = "_rn") -> DataFrame:
    """One row per group: the first by ``order`` (``row_number() = 1``)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) == 1).drop(rank_name)
