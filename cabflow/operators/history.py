"""Histories: successive equal values of a key gathered into periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _starts(rows: DataFrame, by: Sequence[str], order: Sequence[str], value: str, count: str) -> DataFrame:
    """Rows whose value differs from the one before, each with the count of all rows up to the next such row."""
    ordered = Window.partitionBy(*by).orderBy(*order)
    earlier = F.coalesce(F.sum(count).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    new = (F.row_number().over(ordered) == 1) | ~F.lag(value).over(ordered).eqNullSafe(F.col(value))
    starts = rows.withColumns({"_new": new, "_earlier": earlier, "_all": F.sum(count).over(Window.partitionBy(*by))}).where("_new")
    following = F.coalesce(F.lead("_earlier").over(ordered), F.col("_all"))
    return starts.withColumn(count, following - F.col("_earlier")).drop("_new", "_earlier", "_all")


def value_periods(rows: DataFrame, key: str, order: Sequence[str], value: str, span: Column, count: str = "n_rows") -> DataFrame:
    """The first row of each longest run of equal values of a key, with the number of its rows as ``count``.

    ``order`` puts the rows of a key in sequence, without ties.  ``span`` is a value that never
    falls along that sequence, such as the month of the first order column: runs are found
    within each span first, so a key with very many rows is spread over tasks, and
    then joined where they continue.
    """
    runs = _starts(rows.withColumns({count: F.lit(1).cast("long"), "_span": span}), [key, "_span"], order, value, count)
    return _starts(runs.drop("_span"), [key], order, value, count)
