"""Trips from the paged trip API: load, and three questions asked of the loaded records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import catalog
from cabflow.operators.aggregates import category_share, date_span
from cabflow.session import use_utc
from cabflow.sources.paged_api import TRIP_RECORD_FIELDS, read_paged_api, records_from_pages
from cabflow.sources.tables import read_table


def api_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the recorded API responses, up to the first empty page."""
    use_utc(spark)
    return records_from_pages(read_table(spark, tables_dir, "api_pages"))


def load_api_trips(spark: SparkSession, url: str, target: tuple[str, str] | None = None, **options) -> DataFrame:
    """Requests pages of 1,000 records until an empty one, appends every record to a ``trips`` table and returns it.

    ``target`` is the database and folder of an earlier run, to which a rerun
    appends again; without it the table is new.  A failed request fails the load, which then
    adds nothing.  ``options`` are those of ``PagedApiDataSource``.
    """
    use_utc(spark)
    db, folder = target or catalog.run_database(spark, "rest_trips_load")
    records = read_paged_api(spark, url=url, **options)
    records.write.mode("append").format("parquet").option("path", f"{folder}/trips").saveAsTable(f"{db}.trips")
    return spark.table(f"{db}.trips")


def rest_trip_date_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_span(api_records(spark, tables_dir), "Trip_Pickup_DateTime")


def rest_credit_card_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    paid_by_card = F.lower(F.trim(F.col("Payment_Type"))) == F.lit("credit")
    return category_share(api_records(spark, tables_dir), paid_by_card, "credit_card_pct")


def rest_total_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    tips = F.sum(F.col("Tip_Amt").cast("decimal(38,10)"))
    return api_records(spark, tables_dir).agg(F.round(tips, 2).cast("decimal(18,2)").alias("total_tips"))


# ---------------------------------------------------------------- the same results in DuckDB SQL (for tests)

def _field(n: str, t: str) -> str:
    if t == "timestamp":
        return f"CAST(strptime(json_extract_string(item, '$.{n}'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS {n}"
    duck = {"string": "VARCHAR", "bigint": "BIGINT", "double": "DOUBLE"}[t]
    if t == "string":
        return f"json_extract_string(item, '$.{n}') AS {n}"
    return f"TRY_CAST(json_extract_string(item, '$.{n}') AS {duck}) AS {n}"


_RECORDS = f"""WITH e AS (SELECT coalesce(min(page) FILTER (WHERE json_array_length(body) = 0), 9223372036854775807) AS stop FROM api_pages),
p AS (SELECT page, body FROM api_pages, e WHERE page < e.stop),
i AS (SELECT page, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position FROM p),
r AS (SELECT i.page, CAST(i.position AS INTEGER) AS position, json_extract(p.body, '$[' || i.position || ']') AS item
      FROM i JOIN p USING (page))
SELECT page, position, {", ".join(_field(n, t) for n, t in TRIP_RECORD_FIELDS)} FROM r"""

API_TRIPS_SQL = _RECORDS
REST_TRIP_DATE_SPAN_SQL = f"""SELECT min(CAST(Trip_Pickup_DateTime AS DATE)) AS start_date,
  max(CAST(Trip_Pickup_DateTime AS DATE)) AS end_date FROM ({_RECORDS})"""
REST_CREDIT_CARD_SHARE_SQL = f"""SELECT CASE WHEN COUNT(*) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE lower(trim(Payment_Type)) = 'credit')
  / COUNT(*) END AS credit_card_pct FROM ({_RECORDS})"""
REST_TOTAL_TIPS_SQL = f"""SELECT CAST(round(SUM(CAST(Tip_Amt AS DECIMAL(38,10))), 2) AS DECIMAL(18,2)) AS total_tips FROM ({_RECORDS})"""
