"""Reports asked in SQL over named tables, with values bound as parameters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators.quality import check_queries
from cabflow.session import use_utc
from cabflow.sources.tables import read_table

#: Trips are summed per zone before they meet the lookup, so a busy zone is one row there.
BOROUGH_REVENUE = """
WITH per_zone AS (
  SELECT PULocationID, count(*) AS trips, sum(total_amount) AS amount
  FROM yellow_trips
  WHERE tpep_pickup_datetime >= CAST(:start AS timestamp_ntz) AND tpep_pickup_datetime < CAST(:end AS timestamp_ntz)
  GROUP BY PULocationID
)
SELECT Borough, sum(trips) AS trip_count, sum(amount) AS revenue
FROM per_zone LEFT JOIN taxi_zones ON try_cast(trim(LocationID) AS int) = PULocationID
GROUP BY Borough
"""


def query_tables(spark: SparkSession, tables: Mapping[str, DataFrame], query: str, values: Mapping[str, object]) -> DataFrame:
    """The result of a SQL query over DataFrames under the given names.

    ``values`` fill the query's ``:name`` parameters and are never read as SQL.  The names
    stay defined as temporary views of the session, for further queries.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(values))


def sql_interval_report(
    spark: SparkSession, tables_dir: str, query: str = BOROUGH_REVENUE,
    tables: tuple[str, ...] = ("yellow_trips", "taxi_zones"), values: Mapping[str, object] | None = None,
) -> DataFrame:
    """A caller's query over tables of the folder; by default January 2024's revenue per pickup borough."""
    use_utc(spark)
    values = {"start": "2024-01-01", "end": "2024-02-01"} if values is None else values
    return query_tables(spark, {name: read_table(spark, tables_dir, name) for name in tables}, query, values)


#: Names, queries and expected numbers; zones and payments are counted before they meet their lookup.
TRIP_CHECKS = [
    ("row_count_greater_than_zero", """
        SELECT CASE WHEN EXISTS (SELECT * FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP_NTZ '2024-01-01'
          AND tpep_pickup_datetime < TIMESTAMP_NTZ '2024-02-01') THEN 1 ELSE 0 END""", 1),
    ("unknown_zones", """
        SELECT coalesce(sum(n), 0) FROM (SELECT PULocationID, count(*) AS n FROM yellow_trips GROUP BY PULocationID)
        WHERE NOT EXISTS (SELECT * FROM taxi_zones WHERE trim(LocationID) RLIKE '^[0-9]+$' AND try_cast(trim(LocationID) AS int) = PULocationID)""", 0),
    ("unnamed_payments", """
        SELECT coalesce(sum(n), 0) FROM (SELECT payment_type, count(*) AS n FROM yellow_trips GROUP BY payment_type)
        WHERE NOT EXISTS (SELECT * FROM payment_types WHERE payment_type_id = payment_type)""", 0),
    ("unlisted_files", """
        SELECT count(*) FROM (SELECT DISTINCT source_file FROM yellow_trips)
        WHERE NOT EXISTS (SELECT * FROM monthly_files WHERE file_name = source_file)""", 0),
]


def expected_value_checks(
    spark: SparkSession, tables_dir: str, checks: Sequence[tuple[str, str, int]] = TRIP_CHECKS,
    tables: tuple[str, ...] = ("yellow_trips", "taxi_zones", "payment_types", "monthly_files"), stop: bool = False,
) -> DataFrame:
    """A caller's checks of the folder's tables; by default whether January has trips and all codes and files are known."""
    use_utc(spark)
    return check_queries(spark, {name: read_table(spark, tables_dir, name) for name in tables}, checks, stop)


SQL_INTERVAL_REPORT_SQL = """
SELECT z.Borough, count(*) AS trip_count, sum(y.total_amount) AS revenue
FROM yellow_trips y LEFT JOIN taxi_zones z ON try_cast(trim(z.LocationID) AS integer) = y.PULocationID
WHERE y.tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND y.tpep_pickup_datetime < TIMESTAMP '2024-02-01'
GROUP BY z.Borough
"""

EXPECTED_VALUE_CHECKS_SQL = """
WITH a AS (
  SELECT 'row_count_greater_than_zero' AS "check", 1 AS expected, CAST(count(*) > 0 AS BIGINT) AS actual FROM yellow_trips WHERE date_trunc('month', tpep_pickup_datetime) = DATE '2024-01-01'
  UNION ALL SELECT 'unknown_zones', 0, count(*) FROM yellow_trips WHERE PULocationID NOT IN
    (SELECT CAST(trim(LocationID) AS INTEGER) FROM taxi_zones WHERE regexp_full_match(trim(LocationID), '[0-9]+'))
  UNION ALL SELECT 'unnamed_payments', 0, count(*) FROM yellow_trips WHERE payment_type NOT IN (SELECT payment_type_id FROM payment_types)
  UNION ALL SELECT 'unlisted_files', 0, count(DISTINCT source_file) FROM yellow_trips WHERE source_file NOT IN (SELECT file_name FROM monthly_files))
SELECT "check", CAST(expected AS BIGINT) AS expected, actual, actual = expected AS passed FROM a
"""
