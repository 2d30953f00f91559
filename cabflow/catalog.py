"""Catalog tables that loads change: create, truncate-and-fill, replace, append,
partition swaps and views.

Plain Parquet tables have no ``MERGE``/``UPDATE``/``DELETE``, and Spark cannot
overwrite files it is reading.  Changing a partitioned table therefore works
copy-on-write, per partition:

1. the new contents of the affected partitions are computed from the current
   table and the batch, and written to a fresh folder under the table root;
2. each affected partition is then pointed at its new folder (``ADD`` or
   ``SET LOCATION``) or dropped when it became empty.

Only affected partitions are rewritten, readers see either the old or the new
folder of a partition, and old folders are left in place (nothing is deleted).
The swap is not atomic across partitions; one writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import run_folder


def run_database(spark: SparkSession, name: str) -> tuple[str, str]:
    """A new catalog database stored under the shared root: ``(database, folder)``."""
    folder = run_folder(spark, name)
    db = f"{name}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{folder}/db'")
    return db, folder


def run_folder_of(folder: str, name: str) -> str:
    """A new folder for one step inside a job's folder."""
    return f"{folder}/{name}-{uuid.uuid4().hex[:10]}"


def create_table(spark: SparkSession, table: str, columns: Sequence[tuple[str, str]], location: str,
                 partition_by: Sequence[str] = (), comments: dict | None = None) -> str:
    """``CREATE TABLE IF NOT EXISTS`` a typed Parquet table at ``location``.

    ``columns`` are ``(name, type)`` pairs (``timestamp`` means zone-free); partition
    columns must be among them.  ``comments`` describe columns.
    """
    names = {"timestamp": "timestamp_ntz"}
    comments = comments or {}
    cols = ", ".join(
        f"`{n}` {names.get(t, t)}" + (f" COMMENT {_literal(comments[n])}" if n in comments else "")
        for n, t in columns
    )
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet{parts} LOCATION '{location}'")
    return table


def _in_table_order(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in spark.table(table).columns])


def truncate_load(spark: SparkSession, batch: DataFrame, table: str) -> str:
    """Empties a table and refills it with ``batch``, keeping the table's schema."""
    _in_table_order(spark, batch, table).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    return table


def truncate_table(spark: SparkSession, table: str) -> str:
    """Empties a table, keeping its schema (an overwrite with no rows, which also
    works for tables stored at an explicit location)."""
    empty = spark.createDataFrame([], spark.table(table).schema)
    empty.write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    return table


def append_table(spark: SparkSession, batch: DataFrame, table: str, gathered: bool = False) -> str:
    """Adds rows (duplicates kept); the session's file listing of the table is refreshed.

    Rows of a partitioned table are rebalanced on the partition columns first, so a
    partition gets few files instead of one per task (large partitions still split).
    ``gathered`` rows already lie together by partition and are written where they are.
    """
    rows = _in_table_order(spark, batch, table)
    parts = partition_columns(spark, table)
    if parts and not gathered:
        rows = rows.hint("rebalance", *parts)
    rows.write.insertInto(table)
    spark.catalog.refreshTable(table)
    return table


def replace_table(df: DataFrame, table: str, location: str, partition_by: Sequence[str] = ()) -> str:
    """Rebuilds a table and its schema from a query (the full refresh).

    The new contents go to a new folder, so a query reading the old table can feed
    its own replacement.
    """
    w = df.write.format("parquet").mode("overwrite").option("path", f"{location}/v-{uuid.uuid4().hex[:8]}")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(table)
    return table


def create_view(spark: SparkSession, name: str, sql: str) -> str:
    """A stored view that always reflects its sources."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return name


def _literal(v) -> str:
    if v is None:
        raise ValueError("null partition value")
    if isinstance(v, (dt.date, dt.datetime)):
        return f"'{v.isoformat()}'"
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return str(v)


def _partition_spec(col: str, value) -> str:
    return f"{col} = {_literal(value)}"


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def partition_values(spark: SparkSession, table: str) -> set[str]:
    """The values of a table's only partition column, as text."""
    return {_unescape(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def replace_partitions(spark: SparkSession, table: str, part_col: str, new_rows: DataFrame,
                       affected: Iterable, gathered: bool = False) -> list:
    """Replaces the partitions ``affected`` of ``table`` with ``new_rows`` (copy-on-write).

    ``new_rows`` must hold the complete new contents of exactly those partitions
    (rows of other partitions are an error).  Partitions left without rows are
    dropped.  A null partition value is not supported: callers give null-keyed rows
    their own sentinel partition.  Returns the partitions that now hold rows.

    Each existing partition moves from its old folder to its new one in a single step,
    and only emptied ones are dropped.  A swap that is stopped leaves some partitions
    old and some new; applying the same batch again completes it.

    ``gathered`` rows already lie together by partition and are written where they are.
    """
    affected = sorted(set(affected))
    if not affected:
        return []
    side = f"{table_location(spark, table)}/_v-{uuid.uuid4().hex[:10]}"
    rows = _in_table_order(spark, new_rows, table)
    if not gathered:  # rows of a partition go to few tasks (few files), large ones still split
        rows = rows.hint("rebalance", part_col)
    rows.write.mode("errorifexists").partitionBy(part_col).parquet(side)
    present_text = written_partitions(spark, side, part_col)
    present = {v for v in affected if _text(v) in present_text}
    unknown = present_text - {_text(v) for v in affected}
    if unknown:
        raise ValueError(f"rows outside the affected partitions: {sorted(unknown)[:5]}")
    existing = partition_values(spark, table)

    for statement in _swap_statements(table, part_col, side, affected, present, existing):
        spark.sql(statement)
    spark.catalog.refreshTable(table)
    return sorted(present)


def add_partitions(spark: SparkSession, table: str, part_col: str, folders: dict) -> None:
    """Adds partitions whose files are already written: ``folders`` maps each value to its folder."""
    new = [f"PARTITION ({_partition_spec(part_col, value)}) LOCATION {_literal(folder)}" for value, folder in folders.items()]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(new)}")
    spark.catalog.refreshTable(table)


def move_partitions(spark: SparkSession, table: str, part_col: str, folder: str, parts: list) -> None:
    """Points existing partitions to their folders under ``folder``, one after the other."""
    existing = {_text(p) for p in parts}
    for statement in _swap_statements(table, part_col, folder, parts, set(parts), existing):
        spark.sql(statement)
    spark.catalog.refreshTable(table)


def _swap_statements(table: str, part_col: str, side: str, affected: list, present: set, existing: set[str]) -> list[str]:
    """The catalog changes of a swap; stopped after any of them, no partition has lost its rows."""
    at = {v: f"PARTITION ({_partition_spec(part_col, v)})" for v in affected}
    folder = {v: f"LOCATION '{side}/{part_col}={_text(v)}'" for v in present}
    new = [f"{at[v]} {folder[v]}" for v in affected if v in present and _text(v) not in existing]
    moved = [v for v in affected if v in present and _text(v) in existing]
    emptied = [at[v] for v in affected if v not in present and _text(v) in existing]
    return [
        *([f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(new)}"] if new else []),
        *[f"ALTER TABLE {table} {at[v]} SET {folder[v]}" for v in moved],
        *([f"ALTER TABLE {table} DROP IF EXISTS {', '.join(emptied)}"] if emptied else []),
    ]


def _text(value) -> str:
    return value.isoformat() if isinstance(value, (dt.date, dt.datetime)) else str(value)


def written_partitions(spark: SparkSession, folder: str, part_col: str) -> set[str]:
    """Partition values (as text) of the ``part_col=VALUE`` folders just written.

    A file-system listing on the driver (metadata only), not a Spark job.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{part_col}="
    out = set()
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.add(_unescape(name[len(prefix):]))
    return out


def _unescape(text: str) -> str:
    """Undoes the %XX escaping of partition folder names."""
    from urllib.parse import unquote

    return unquote(text)
