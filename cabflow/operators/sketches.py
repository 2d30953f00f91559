"""Approximate aggregates that stay mergeable under skew.

Each is an aggregate with a small fixed-size buffer (a quantile summary, a
HyperLogLog++ register array), so a zone holding a large share of all trips is
reduced map-side like any other group and never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                     names: Sequence[str], accuracy: int = 1000) -> DataFrame:
    """Per group: exact non-null count ``n`` and approximate quantiles.

    ``percentile_approx`` has a rank error of at most ``n / accuracy``.
    """
    q = F.percentile_approx(F.col(value), list(qs), accuracy)
    out = df.groupBy(*keys).agg(F.count(F.col(value)).alias("n"), q.alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def approx_distinct(df: DataFrame, keys: Sequence, cols: Sequence[str], name: str, rsd: float = 0.01) -> DataFrame:
    """Per group: HyperLogLog++ estimate of the distinct combinations of ``cols``."""
    combo: Column = F.struct(*[F.col(c) for c in cols]) if len(cols) > 1 else F.col(cols[0])
    return df.groupBy(*keys).agg(F.approx_count_distinct(combo, rsd).alias(name))


def heavy_hitters(df: DataFrame, key: str, share: float = 0.015, name: str = "est_count") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    The per-key count runs with map-side partial aggregation, so each task ships one
    row per key it saw.  The aggregated table is cached and its total (one number)
    is read on the driver, so the input is scanned once and no task ever holds all
    keys together.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).cache()
    total = counts.agg(F.sum(name)).first()[0] or 0
    return counts.where(F.col(name) >= F.lit(total * share)).select(key, name)
