"""Reading CSV files of any layout: as text, with declared types or with inferred ones."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Doubled quotes inside quoted fields, and spaces kept, as most programs write CSV.
DIALECT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: Reads an empty field as null and a quoted empty field as empty text, and quoted line breaks as they are.
EXACT = DIALECT | {"nullValue": "\0", "multiLine": "true"}

INTEGER = r"^-?(0|[1-9][0-9]*)$"
NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def read_csv(
    spark: SparkSession, *paths: str, schema: StructType | str | None = None, infer: bool = False, strict: bool = False, **options: str
) -> DataFrame:
    """Reads CSV files with a header line, compressed or not.

    Every column is text unless ``schema`` declares the types or ``infer`` has Spark find
    them in one more pass over the files.  A value that does not fit its declared type
    becomes null, or fails the read when ``strict`` is set.  Further options go to Spark's reader.
    """
    reader = spark.read.options(header="true", mode="FAILFAST" if strict else "PERMISSIVE", **DIALECT | options)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", str(infer).lower())
    return reader.csv(list(paths))


def read_csv_by_name(
    spark: SparkSession, paths: Sequence[str], types: StructType | None = None, infer: bool = False, file_column: str = "file_name"
) -> DataFrame:
    """Reads CSV files whose header lines name the same columns in any order, losing no value.

    Fields go to columns by name.  ``types`` declares the columns: a file may lack some of
    them, which are null then, others are left out, and a value that does not fit its type fails
    the read.  Without it the columns of all files are kept as text or, with ``infer``, in
    the narrowest type that holds each value of the column (see ``narrowest_types``).
    An empty field is null, a quoted one is empty text.  ``file_column`` names the file of each row.
    """
    with ThreadPoolExecutor(16) as pool:  # reads one line of each file
        headers = pool.map(lambda path: tuple(read_csv(spark, path, **EXACT).columns), paths)
    layouts = defaultdict(list)
    for path, header in zip(paths, headers, strict=True):
        layouts[header].append(path)
    declared = {f.name: f.dataType for f in types.fields} if types else {}
    names = list(declared) if types else list(dict.fromkeys(n for header in layouts for n in header))
    frames = []
    for header, files in layouts.items():
        schema = StructType([StructField(n, declared.get(n, StringType())) for n in header])
        rows = read_csv(spark, *files, schema=schema, strict=True, **EXACT)
        columns = [F.col(f"`{n}`") if n in header else F.lit(None).cast(declared.get(n, StringType())).alias(n) for n in names]
        frames.append(rows.select(*columns, F.col("_metadata.file_name").alias(file_column)))
    rows = reduce(DataFrame.unionByName, frames)
    return rows.select(*_narrowed(rows, names), file_column) if infer and not types else rows


def narrowest_type(values: Column) -> Column:
    """The aggregate that names the narrowest type in which all texts keep their value.

    ``int``, ``bigint``, ``double``, ``timestamp_ntz``, or ``string``, also when there are no
    values.  A number with leading zeros or a plus sign is a code, not a number.
    """
    def all_are(condition: Column) -> Column:
        return F.coalesce(F.bool_and(F.coalesce(condition, F.lit(False)) | values.isNull()), F.lit(False)) & (F.count(values) > 0)

    whole, number = F.regexp_like(values, F.lit(INTEGER)), F.regexp_like(values, F.lit(NUMBER))
    exact = ~whole | (F.length(values) <= 15)  # longer whole numbers may lose digits as a double
    return (
        F.when(all_are(whole & values.try_cast("int").isNotNull()), "int")
        .when(all_are(whole & values.try_cast("bigint").isNotNull()), "bigint")
        .when(all_are(number & exact), "double")
        .when(all_are(F.regexp_like(values, F.lit(TIME)) & values.try_cast("timestamp_ntz").isNotNull()), "timestamp_ntz")
        .otherwise("string")
    )


def _narrowed(rows: DataFrame, names: Sequence[str]) -> list[Column]:
    found = rows.agg(*[narrowest_type(F.col(f"`{n}`")).alias(str(i)) for i, n in enumerate(names)]).first()
    return [F.col(f"`{n}`").cast(kind).alias(n) for n, kind in zip(names, found, strict=True)]


def lay_table_over_csv(spark: SparkSession, table: str, folder: str, schema: StructType) -> str:
    """Stores a table whose rows are those of the CSV files in ``folder``; nothing is copied.

    The schema gives the columns in the order of the files; surplus fields at the end of a
    line are ignored.  Read it with ``files_as_they_are``.
    """
    spark.catalog.createTable(table, path=folder, source="csv", schema=schema, header="true", **EXACT)
    return table


def files_as_they_are(spark: SparkSession, table: str, file_column: str = "file_name") -> DataFrame:
    """The rows of a table over files with the file of each, after a new look at which files there are."""
    spark.catalog.refreshTable(table)
    return spark.table(table).select("*", F.col("_metadata.file_name").alias(file_column))
