"""Merging the many small files that repeated loads leave in a partitioned table."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import catalog


def partition_files(spark: SparkSession, table: str, part_col: str) -> DataFrame:
    """Every data file with rows: its partition value, ``file``, ``size`` and ``n_rows``; reads only file footers."""
    spark.catalog.refreshTable(table)
    where = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
    return spark.table(table).groupBy(part_col, *where).agg(F.count("*").alias("n_rows"))


def compact_table(spark: SparkSession, table: str, part_col: str, target_size: int = 128 << 20) -> DataFrame:
    """Rewrites partitions that have more files than their size needs; no row changes.

    One row per partition: its value, ``n_rows``, and its files before and after the run.  A
    partition needs one file for each ``target_size`` bytes, or a part of it.

    New files are written beside the old ones and counted; only if each partition has as many rows
    as before, the table's partitions move to them, one at a time.  So a run that is
    stopped leaves every partition with all its rows, old or new, and the next run does the rest.
    The files that were replaced belong to no partition any more.  They stay where they are, for
    readers that still use them, and are listed in ``TABLE_replaced_files`` for whoever cleans the store.
    """
    before = None
    while True:
        files = partition_files(spark, table, part_col)
        now = {
            r.part: r for r in files.groupBy(F.col(part_col).alias("part")).agg(
                F.sum("n_rows").alias("n_rows"), F.count("*").alias("files"), F.sum("size").alias("size")
            ).collect()
        }
        before = before or now
        surplus = {part: -(-r.size // target_size) for part, r in now.items() if r.files > -(-r.size // target_size)}
        if not surplus:
            break
        _rewrite(spark, table, part_col, surplus, {part: now[part].n_rows for part in surplus}, files)
    rows = [(part, r.n_rows, before[part].files, r.files) for part, r in now.items()]
    kind = spark.table(table).schema[part_col].dataType.simpleString()
    return spark.createDataFrame(rows, f"{part_col} {kind}, n_rows bigint, files_before bigint, files_after bigint")


def _rewrite(spark: SparkSession, table: str, part_col: str, needed: dict, n_rows: dict, files: DataFrame) -> None:
    """Writes the partitions anew with as many files as needed, checks them, and moves the table to them."""
    folder = catalog.run_folder_of(catalog.table_location(spark, table), "_compact")
    kind = spark.table(table).schema[part_col].dataType.simpleString()
    before = [0, *accumulate(needed.values())]
    wanted = spark.createDataFrame([(part, n, at) for (part, n), at in zip(needed.items(), before, strict=False)], f"part {kind}, wanted bigint, before bigint")
    # A partition's rows are dealt over its files in turn, and a task writes one file.
    rows = spark.table(table).where(F.col(part_col).isin(list(needed))).join(F.broadcast(wanted), F.col(part_col) == F.col("part"))
    dealt = rows.repartitionById(before[-1], (F.col("before") + F.pmod(F.monotonically_increasing_id(), "wanted")).cast("int"))
    dealt.select(*spark.table(table).columns).write.partitionBy(part_col).parquet(folder)
    written = spark.read.schema(spark.table(table).schema).parquet(folder).groupBy(part_col).count().collect()
    if {r[0]: r[1] for r in written} != n_rows:
        raise RuntimeError(f"{table}: the files in {folder} do not hold the rows of the partitions; the table is unchanged")
    replaced = f"{folder}-replaced"
    files.join(wanted, F.col(part_col) == F.col("part"), "left_semi").select(part_col, "file").write.parquet(replaced)
    catalog.move_partitions(spark, table, part_col, folder, list(needed))
    spark.read.parquet(replaced).write.mode("append").saveAsTable(f"{table}_replaced_files")  # only once no partition uses them
