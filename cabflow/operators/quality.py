"""Data-quality checks.

Each check yields rows ``(check, column, violations, passed)``.  Column checks of one
table are evaluated together in a single aggregation pass (``check_report``), and
only ``not_null`` and ``primary_key`` count nulls as violations; the other checks
ignore nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """A declared column check: ``not_null``, ``unique``, ``non_negative``, ``positive``
    or ``accepted_values`` (with ``values``)."""

    check: str
    column: str
    values: tuple = field(default=())

    def violations(self) -> Column:
        c = F.col(self.column)
        if self.check == "not_null":
            return F.count_if(c.isNull())
        if self.check == "unique":
            return F.count(F.lit(1)) - F.count_distinct(c)
        if self.check == "non_negative":
            return F.count_if(c < 0)
        if self.check == "positive":
            return F.count_if(c <= 0)
        if self.check == "accepted_values":
            return F.count_if(~c.isin(*self.values))
        raise ValueError(f"unknown check {self.check}")


def check_report(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluates column checks of one table in one pass: ``check, column, violations, passed``."""
    counts = df.agg(*[c.violations().cast("bigint").alias(f"__v{i}") for i, c in enumerate(checks)])
    rows = [
        F.struct(F.lit(c.check).alias("check"), F.lit(c.column).alias("column"), F.col(f"__v{i}").alias("violations"))
        for i, c in enumerate(checks)
    ]
    return (
        counts.select(F.inline(F.array(*rows)))
        .withColumn("violations", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint"))
        .withColumn("passed", F.col("violations") == 0)
    )


def check_primary_key(df: DataFrame, keys: Sequence[str], nulls_violate: bool = True) -> DataFrame:
    """Rows whose key has a null or occurs more than once (one shuffle on the key).

    With ``nulls_violate=False`` a null key part is an ordinary value and only
    repeated keys count, which suits keys that hold a null group by design.
    """
    any_null = F.lit(False)
    for k in keys if nulls_violate else []:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    bad = per_key.agg(
        F.coalesce(F.sum(F.when(any_null | (F.col("n") > 1), F.col("n"))), F.lit(0)).cast("bigint").alias("violations")
    )
    return bad.select(
        F.lit("primary_key").alias("check"), F.lit(",".join(keys)).alias("column"),
        "violations", (F.col("violations") == 0).alias("passed"),
    )


def check_queries(spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[tuple[str, str, int]], stop: bool = False) -> DataFrame:
    """A caller's own checks: ``check``, ``expected``, ``actual`` and ``passed``.

    Each check is a name, a SQL query over the named tables that gives one whole number, and the
    number expected.  A null or no number does not pass.  With ``stop`` a failed
    check raises ``CheckFailed`` once all have run, so a load can end there.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    rows = [
        spark.sql(f"SELECT ({query}) AS actual").select(
            F.lit(name).alias("check"), F.lit(expected).cast("bigint").alias("expected"), F.col("actual").cast("bigint"),
            F.col("actual").eqNullSafe(F.lit(expected)).alias("passed"),
        )
        for name, query, expected in checks
    ]
    report = reduce(DataFrame.unionByName, rows)
    if not stop:
        return report
    found = report.collect()
    failed = [f"{r.check}: {r.actual}, expected {r.expected}" for r in found if not r.passed]
    if failed:
        raise CheckFailed("; ".join(failed))
    return spark.createDataFrame(found, report.schema)


class CheckFailed(RuntimeError):
    """Raised when a blocking check has violations."""


def assert_passed(report: DataFrame) -> DataFrame:
    """Fails when any check of a (small) report did not pass; returns the report."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        raise CheckFailed("; ".join(f"{r['check']}({r['column']}): {r['violations']}" for r in failed))
    return report
