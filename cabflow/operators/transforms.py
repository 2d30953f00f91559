"""Unions of trip tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_services(frames: Mapping[str, DataFrame], tag: str = "service_type") -> DataFrame:
    """Stacks tables on their shared columns (first table's order), tagging each row.

    Duplicates are kept (``UNION ALL``).
    """
    items = list(frames.items())
    cols = list(items[0][1].columns)
    for _, df in items[1:]:
        present = set(df.columns)
        cols = [c for c in cols if c in present]
    out = None
    for service, df in items:
        part = df.select(*cols, F.lit(service).alias(tag))
        out = part if out is None else out.unionByName(part)
    return out


def union_drifting(frames: Iterable[DataFrame], schema=None) -> DataFrame:
    """Stacks tables by column name; absent columns become null.

    With ``schema`` every input is first cast to it, so files whose types or letter
    case drifted (e.g. ``bigint`` against ``double``) still stack.
    """
    out = None
    for df in frames:
        if schema is not None:
            own = {c.lower(): c for c in df.columns}
            df = df.select(
                *[
                    (F.col(own[f.name.lower()]) if f.name.lower() in own else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in schema.fields
                ]
            )
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out
