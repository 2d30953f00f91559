"""Compare the values of each monthly file with those of the month before, to catch exports that shifted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.plans import trips as T
from cabflow.schemas import YELLOW_COLUMNS

#: Columns whose values are names, not quantities.
CODES = ("VendorID", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type")
COLUMNS = [name for name, kind in YELLOW_COLUMNS if kind != "timestamp"]


def value_shifts(trips: DataFrame, periods: DataFrame) -> DataFrame:
    """How far each column of each file moved from the files of the calendar month before.

    ``periods`` gives the ``period`` of files by ``file_name``.  ``null_share`` and
    ``baseline_null_share`` are shares of nulls.  ``shift``, from 0 to 1, compares the other
    values: for codes half the sum of the differences between their shares, for quantities the
    largest difference between the shares of values up to any number, with NaN as the largest.
    It is null if a side has no values.  Files without a period or a month before are left out.

    Values are counted where they are read, so the rest works on different values, not on trips.
    """
    def value(name: str) -> Column:
        code, number = (F.col(name), F.lit(None)) if name in CODES else (F.lit(None), F.col(name))
        return F.struct(F.lit(name).alias("column_name"), code.cast("string").alias("code"), number.cast("double").alias("number"))

    counts = trips.select("source_file", F.inline(F.array(*map(value, COLUMNS)))).groupBy("source_file", "column_name", "code", "number").agg(F.count("*").alias("n"))
    month = F.trunc("period", "MM")
    dated = periods.select(F.col("file_name").alias("of_file"), month.alias("month"))
    counts = counts.join(dated, F.col("source_file") == F.col("of_file")).drop("of_file")
    following = periods.select(F.col("file_name").alias("later_file"), F.add_months(month, -1).alias("month_before"))
    earlier = counts.join(following, F.col("month") == F.col("month_before")).select(
        F.col("later_file").alias("source_file"), "column_name", "code", "number", F.lit(0).alias("n"), F.col("n").alias("n_before")
    )
    both = counts.select("source_file", "column_name", "code", "number", "n", F.lit(0).alias("n_before")).unionByName(earlier)
    values = both.groupBy("source_file", "column_name", "code", "number").agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before"))

    column = Window.partitionBy("source_file", "column_name")
    up_to = column.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    known = F.col("code").isNotNull() | F.col("number").isNotNull()

    def share(n: str, over: Window) -> Column:
        return F.try_divide(F.sum(F.when(known, F.col(n))).over(over), F.sum(F.when(known, F.col(n))).over(column))

    one = F.try_divide(F.when(known, F.col("n")), F.sum(F.when(known, F.col("n"))).over(column))
    other = F.try_divide(F.when(known, F.col("n_before")), F.sum(F.when(known, F.col("n_before"))).over(column))
    apart = values.select(
        "*", known.alias("known"), F.abs(one - other).alias("of_value"), F.abs(share("n", up_to) - share("n_before", up_to)).alias("up_to_value")
    )
    nulls = lambda n: F.try_divide(F.sum(F.when(F.col("known"), F.lit(0)).otherwise(F.col(n))), F.sum(n))
    shift = F.when(F.col("column_name").isin(*CODES), F.sum("of_value") / 2).otherwise(F.max("up_to_value"))
    report = apart.groupBy("source_file", "column_name").agg(
        nulls("n").alias("null_share"), nulls("n_before").alias("baseline_null_share"), shift.alias("shift")
    )
    return report.where("null_share is not null and baseline_null_share is not null")


def monthly_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts of all yellow files against the month before."""
    return value_shifts(T.yellow(spark, tables_dir), T.monthly_files(spark, tables_dir))
