"""Landing monthly files under a service/year/month layout and reporting what arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.plans import trips as T
from cabflow.plans.layers import file_name, months_between
from cabflow.session import run_folder, use_utc
from cabflow.sources.green_csv import BOM, file_period
from cabflow.schemas import GREEN_HEADER
from cabflow.sources.tables import read_table


def _month(text: str) -> dt.date:
    return dt.datetime.strptime(text, "%Y-%m").date()


def land_monthly_files(spark: SparkSession, tables_dir: str, services=("yellow", "green", "fhv"),
                       start: str = "2023-10", end: str = "2024-04", root: str | None = None) -> DataFrame:
    """Lands each expected monthly file under ``root/SERVICE/year=YYYY/month=MM`` and
    reports per service and month: file name, whether the manifest lists it, rows
    delivered and ``loaded``/``skipped``.

    Row counts are taken from the landed data (one write per service, then a
    partial aggregation), so the sources are read once.
    """
    use_utc(spark)
    root = root or run_folder(spark, "land_monthly_files")
    months = months_between(_month(start), _month(end))
    expected = [(s, m, file_name(s, m)) for s in services for m in months]
    names = {s: [n for s2, _, n in expected if s2 == s] for s in services}

    counts = []
    for service in services:
        if not names[service]:
            continue
        if service == "green":
            src = read_table(spark, tables_dir, "green_csv_lines").where(F.col("file_name").isin(names[service]))
            src = src.withColumnRenamed("file_name", "source_file")
        else:
            table = T.yellow(spark, tables_dir) if service == "yellow" else T.fhv(spark, tables_dir)
            src = table.where(F.col("source_file").isin(names[service]))
        year, month = file_period(F.col("source_file"))
        src = src.withColumns({"year": year, "month": month})
        src.write.partitionBy("year", "month").parquet(f"{root}/{service}")
        landed = spark.read.schema(src.schema).parquet(f"{root}/{service}")
        if service == "green":
            line = F.col("line")
            is_data = ~((line == F.lit("")) | line.startswith("#")
                        | (F.regexp_replace(line, f"^{BOM}", "") == F.lit(GREEN_HEADER)))
            n = F.count_if(is_data)
        else:
            n = F.count(F.lit(1))
        counts.append(landed.groupBy(F.col("source_file").alias("file_name")).agg(n.alias("n_rows")))

    wanted = spark.createDataFrame(expected, "service_type string, period date, file_name string")
    manifest = T.monthly_files(spark, tables_dir).select("file_name", F.lit(True).alias("listed"))
    out = wanted.join(manifest, "file_name", "left")
    if counts:
        allc = counts[0]
        for c in counts[1:]:
            allc = allc.unionByName(c)
        out = out.join(allc, "file_name", "left")
    else:
        out = out.withColumn("n_rows", F.lit(None).cast("bigint"))
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "service_type", "period", "file_name", F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        n_rows.alias("n_rows"), F.when(n_rows > 0, F.lit("loaded")).otherwise(F.lit("skipped")).alias("status"),
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL (for tests)

LAND_MONTHLY_FILES_SQL = f"""WITH e AS (
  SELECT s AS service_type, CAST(m AS DATE) AS period,
    s || '_tripdata_' || strftime(m, '%Y-%m') || CASE WHEN s = 'green' THEN '.csv.gz' ELSE '.parquet' END AS file_name
  FROM (VALUES ('yellow'), ('green'), ('fhv')) v(s),
       (SELECT unnest(generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2024-04-01', INTERVAL 1 MONTH)) AS m)),
c AS (
  SELECT source_file AS file_name, COUNT(*) AS n FROM yellow_trips GROUP BY 1
  UNION ALL SELECT source_file, COUNT(*) FROM fhv_trips GROUP BY 1
  UNION ALL SELECT file_name, COUNT(*) FILTER (WHERE NOT (line = '' OR starts_with(line, '#')
    OR regexp_replace(line, '^\\x{{FEFF}}', '') = '{GREEN_HEADER}')) FROM green_csv_lines GROUP BY 1)
SELECT e.service_type, e.period, e.file_name, m.file_name IS NOT NULL AS listed, coalesce(c.n, 0) AS n_rows,
  CASE WHEN coalesce(c.n, 0) > 0 THEN 'loaded' ELSE 'skipped' END AS status
FROM e LEFT JOIN monthly_files m ON m.file_name = e.file_name LEFT JOIN c ON c.file_name = e.file_name"""
