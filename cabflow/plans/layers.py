"""The layered trip pipeline: raw, staging and report tables with checks.

* raw      - normalized trips of the monthly files, appended as they are fetched
             (partitioned by pickup day);
* lookup   - the payment-type seed, replaced on every load and checked;
* staging  - raw trips of an interval with payment names, repeated trips removed;
             the interval is replaced in place (partitioned by pickup day);
* report   - daily trip count and fares per taxi type and payment name; the
             interval's days are replaced, emptied days dropped.

Because staging removes repeated trips, rerunning an interval (or running it after
the same months were appended to raw again) gives the same report.  All tables live
in one catalog database under the shared root.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabflow import catalog
from cabflow.functions.time import calendar_date, ntz
from cabflow.operators.aggregates import exact_mean, exact_sum
from cabflow.operators.joins import join_payment_names
from cabflow.operators.quality import Check, CheckFailed, assert_passed, check_primary_key, check_report
from cabflow.operators.rankings import first_per_group
from cabflow.plans import trips as T
from cabflow.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from cabflow.session import run_folder, use_utc
from cabflow.sources.green_csv import green_trips
from cabflow.sources.tables import read_table

RAW_NAMES = [n for n, _ in RAW_TRIP_COLUMNS]
STAGED_COLUMNS = RAW_TRIP_COLUMNS[:5] + [("taxi_type", "string"), ("payment_type_name", "string")]
STAGED_NAMES = [n for n, _ in STAGED_COLUMNS]
TRIP_KEY = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount"]
REPORT_COLUMNS = [
    ("trip_date", "date"), ("taxi_type", "string"), ("payment_type", "string"),
    ("trip_count", "bigint"), ("total_fare", "double"), ("avg_fare", "double"),
]
REPORT_NAMES = [n for n, _ in REPORT_COLUMNS]
REPORT_KEY = ["trip_date", "taxi_type", "payment_type"]
EXTENSIONS = {"yellow": ".parquet", "green": ".csv.gz", "fhv": ".parquet"}

DEFAULT_START = dt.datetime(2023, 10, 1)
DEFAULT_END = dt.datetime(2024, 4, 1)


def months_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Month starts from the start's month to the end's, both included; [] if reversed."""
    a, b = dt.date(start.year, start.month, 1), dt.date(end.year, end.month, 1)
    out = []
    while a <= b:
        out.append(a)
        a = dt.date(a.year + (a.month == 12), a.month % 12 + 1, 1)
    return out


def file_name(service: str, month: dt.date) -> str:
    """Monthly file name of a service, e.g. ``green_tripdata_2024-01.csv.gz``."""
    return f"{service}_tripdata_{month:%Y-%m}{EXTENSIONS[service]}"


def _as_dt(v) -> dt.datetime:
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return dt.datetime.fromisoformat(str(v))


def days_touched(start: dt.datetime, end: dt.datetime) -> list[dt.date]:
    """Calendar days overlapping ``[start, end)``."""
    if end <= start:
        return []
    last = (end - dt.timedelta(microseconds=1)).date()
    d, out = start.date(), []
    while d <= last:
        out.append(d)
        d += dt.timedelta(days=1)
    return out


def in_interval(trips: DataFrame, start, end) -> DataFrame:
    """Trips with a pickup in ``[start, end)``; of a table by ``pickup_date``, only those days are read."""
    start, end = _as_dt(start), _as_dt(end)
    rows = trips.where((F.col("pickup_datetime") >= ntz(start)) & (F.col("pickup_datetime") < ntz(end)))
    if "pickup_date" not in trips.columns:
        return rows
    return rows.where((F.col("pickup_date") >= F.lit(start.date())) & (F.col("pickup_date") <= F.lit(end.date())))


def normalized_trips(spark: SparkSession, tables_dir: str, names: dict[str, list[str]],
                     with_file: bool = False) -> DataFrame:
    """The seven raw columns of the listed files of each service (repeats kept);
    ``with_file`` adds the source file name as ``_file``."""
    parts = []
    if names.get("yellow"):
        y = T.yellow(spark, tables_dir).where(F.col("source_file").isin(names["yellow"]))
        parts.append(y.select(
            F.col("tpep_pickup_datetime").alias("pickup_datetime"), F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
            F.col("PULocationID").alias("pickup_location_id"), F.col("DOLocationID").alias("dropoff_location_id"),
            "fare_amount", "payment_type", F.lit("yellow").alias("taxi_type"),
            *([F.col("source_file").alias("_file")] if with_file else []),
        ))
    if names.get("green"):
        lines = read_table(spark, tables_dir, "green_csv_lines").where(F.col("file_name").isin(names["green"]))
        g = green_trips(lines)
        parts.append(g.select(
            F.col("lpep_pickup_datetime").alias("pickup_datetime"), F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
            F.col("PULocationID").alias("pickup_location_id"), F.col("DOLocationID").alias("dropoff_location_id"),
            "fare_amount", "payment_type", F.lit("green").alias("taxi_type"),
            *([F.col("file_name").alias("_file")] if with_file else []),
        ))
    if not parts:
        empty = spark.createDataFrame([], RAW_TRIP_SCHEMA)
        return empty.withColumn("_file", F.lit(None).cast("string")) if with_file else empty
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_rows(raw: DataFrame, lookup: DataFrame, start=None, end=None) -> DataFrame:
    """Staged trips: optional interval ``[start, end)``, payment names, one row per trip.

    Trips equal in the five key columns (nulls equal) keep the row with the smallest
    ``taxi_type``, then smallest payment name, nulls last, so green wins over yellow.
    """
    if start is not None:
        raw = in_interval(raw, start, end)
    named = join_payment_names(raw, lookup)
    one = first_per_group(named, TRIP_KEY, [F.asc_nulls_last("taxi_type"), F.asc_nulls_last("payment_type_name")])
    return one.select(*STAGED_NAMES)


def report_rows(staged: DataFrame, start=None, end=None) -> DataFrame:
    """Daily trip count, fare total and mean per taxi type and payment name."""
    if start is not None:
        staged = in_interval(staged, start, end)
    return staged.groupBy(
        calendar_date(F.col("pickup_datetime")).alias("trip_date"), "taxi_type",
        F.col("payment_type_name").alias("payment_type"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum(F.col("fare_amount")).alias("total_fare"),
        exact_mean(F.col("fare_amount")).alias("avg_fare"),
    )


LOOKUP_CHECKS = [Check("not_null", "payment_type_id"), Check("unique", "payment_type_id"), Check("not_null", "payment_type_name")]


def layer_checks(lookup: DataFrame, staged: DataFrame, report: DataFrame, raw: DataFrame, start, end,
                 null_keys_violate: bool = True) -> DataFrame:
    """Every declared check of the lookup, staging and report layers for an interval:
    ``asset, check, column, violations, passed``.

    With ``null_keys_violate=False`` the key checks count only repeated keys: the
    report keeps unknown payment codes as a null ``payment_type`` group and staging
    keeps trips with a null fare, and both are valid rows.
    """
    s = in_interval(staged, start, end)
    r = report.where((F.col("trip_date") >= F.lit(_as_dt(start).date())) & (F.col("trip_date") < F.lit(_as_dt(end))))
    raw_check = in_interval(raw, start, end).agg(
        F.when(F.count(F.lit(1)) > 0, 0).otherwise(1).cast("bigint").alias("violations")
    ).select(F.lit("raw_rows_in_interval").alias("check"), F.lit(None).cast("string").alias("column"), "violations",
             (F.col("violations") == 0).alias("passed"))
    parts = [
        ("payment_types", check_report(lookup, LOOKUP_CHECKS)),
        ("staging", check_report(s, [Check("not_null", "pickup_datetime")])),
        ("staging", check_primary_key(s, TRIP_KEY, null_keys_violate)),
        ("staging", raw_check),
        ("report", check_report(r, [Check("non_negative", "trip_count")])),
        ("report", check_primary_key(r, REPORT_KEY, null_keys_violate)),
    ]
    out = None
    for asset, df in parts:
        part = df.select(F.lit(asset).alias("asset"), "check", "column", "violations", "passed")
        out = part if out is None else out.unionByName(part)
    return out


@dataclass
class Layers:
    """The tables of one pipeline, in one catalog database."""

    spark: SparkSession
    tables_dir: str
    db: str
    folder: str

    @classmethod
    def create(cls, spark: SparkSession, tables_dir: str, name: str = "layers") -> "Layers":
        use_utc(spark)
        db, folder = catalog.run_database(spark, name)
        self = cls(spark, tables_dir, db, folder)
        catalog.create_table(spark, self.raw, RAW_TRIP_COLUMNS + [("pickup_date", "date")], f"{folder}/raw", ["pickup_date"])
        catalog.create_table(spark, self.staging, STAGED_COLUMNS + [("pickup_date", "date")], f"{folder}/staging", ["pickup_date"])
        catalog.create_table(spark, self.report, REPORT_COLUMNS, f"{folder}/report", ["trip_date"])
        return self

    @property
    def raw(self) -> str:
        return f"{self.db}.raw_trips"

    @property
    def lookup(self) -> str:
        return f"{self.db}.payment_lookup"

    @property
    def staging(self) -> str:
        return f"{self.db}.staged_trips"

    @property
    def report(self) -> str:
        return f"{self.db}.daily_payment_report"

    @property
    def skipped(self) -> str:
        return f"{self.db}.skipped_files"

    # -- raw ---------------------------------------------------------------
    def ingest_raw(self, start, end, services=("yellow", "green")) -> DataFrame:
        """Appends the normalized rows of each service's monthly files in range.

        Months run from the start's month to the end's, both included.  The rows of each
        file are counted as they are appended; files without rows are recorded in the
        ``skipped_files`` table, which is returned.
        """
        months = months_between(_as_dt(start).date(), _as_dt(end).date())
        names = {s: [file_name(s, m) for m in months] for s in services}
        expected = [(s, n) for s, ns in names.items() for n in ns]
        batch = normalized_trips(self.spark, self.tables_dir, names, with_file=True)
        found = {}
        if not batch.isEmpty():  # a write without rows observes nothing
            rows = Observation()
            counted = batch.observe(rows, F.count("*").alias("all"), *[F.count_if(F.col("_file") == n).alias(n) for _, n in expected])
            catalog.append_table(self.spark, counted.select(*RAW_NAMES, calendar_date(F.col("pickup_datetime")).alias("pickup_date")), self.raw)
            found = rows.get
        skipped = self.spark.createDataFrame([e for e in expected if not found.get(e[1])], "service_type string, file_name string")
        skipped.write.mode("append").format("parquet").option("path", f"{self.folder}/skipped").saveAsTable(self.skipped)
        return self.spark.table(self.skipped)

    # -- lookup --------------------------------------------------------------
    def load_lookup(self) -> DataFrame:
        """Replaces the payment lookup from the seed and fails on a failed check."""
        seed = read_table(self.spark, self.tables_dir, "payment_types").select(
            F.col("payment_type_id").cast("int"), F.col("payment_type_name").cast("string")
        )
        catalog.replace_table(seed, self.lookup, f"{self.folder}/lookup")
        table = self.spark.table(self.lookup)
        assert_passed(check_report(table, LOOKUP_CHECKS))
        return table

    # -- staging -------------------------------------------------------------
    def stage(self, start, end, check: bool = True) -> DataFrame:
        """Replaces ``[start, end)`` of staging with freshly staged raw rows."""
        start, end = _as_dt(start), _as_dt(end)
        days = days_touched(start, end)
        staged = stage_rows(self.spark.table(self.raw), self.spark.table(self.lookup), start, end)
        staged = staged.withColumn("pickup_date", calendar_date(F.col("pickup_datetime")))
        current = self.spark.table(self.staging).where(F.col("pickup_date").isin(days))
        inside = (F.col("pickup_datetime") >= ntz(start)) & (F.col("pickup_datetime") < ntz(end))
        kept = current.where(~F.coalesce(inside, F.lit(False)))
        catalog.replace_partitions(self.spark, self.staging, "pickup_date", kept.unionByName(staged), days)
        if check:
            assert_passed(check_report(in_interval(self.spark.table(self.staging), start, end), [Check("not_null", "pickup_datetime")]))
            if in_interval(self.spark.table(self.raw), start, end).isEmpty():
                raise CheckFailed("raw_rows_in_interval: no raw rows in the interval")
        return in_interval(self.spark.table(self.staging), start, end).select(*STAGED_NAMES)

    # -- report --------------------------------------------------------------
    def build_report(self, start, end, check: bool = True) -> DataFrame:
        """Replaces the report days of ``[start, end)`` (midnight bounds)."""
        start, end = _as_dt(start), _as_dt(end)
        if start.time() != dt.time(0) or end.time() != dt.time(0):
            raise ValueError("report intervals must start and end at midnight")
        days = days_touched(start, end)
        rows = report_rows(self.spark.table(self.staging), start, end)
        catalog.replace_partitions(self.spark, self.report, "trip_date", rows, days)
        out = self.spark.table(self.report).where(F.col("trip_date").isin(days)).select(*REPORT_NAMES)
        if check:
            assert_passed(check_report(out, [Check("non_negative", "trip_count")]))
            assert_passed(check_primary_key(out, REPORT_KEY, nulls_violate=False))
        return out

    def checks(self, start, end, null_keys_violate: bool = True) -> DataFrame:
        return layer_checks(
            self.spark.table(self.lookup), self.spark.table(self.staging), self.spark.table(self.report),
            self.spark.table(self.raw), _as_dt(start), _as_dt(end), null_keys_violate,
        )

    def run_interval(self, start, end) -> DataFrame:
        """Raw, lookup, staging and report for one interval, in dependency order."""
        start, end = _as_dt(start), _as_dt(end)
        self.ingest_raw(start, end - dt.timedelta(microseconds=1))
        self.load_lookup()
        self.stage(start, end, check=False)
        out = self.build_report(start, end, check=False)
        results = self.checks(start, end, null_keys_violate=False)
        run_id = uuid.uuid4().hex
        results.withColumn("run_id", F.lit(run_id)).write.mode("append").format("parquet").option(
            "path", f"{self.folder}/checks"
        ).saveAsTable(f"{self.db}.check_results")
        assert_passed(self.spark.table(f"{self.db}.check_results").where(F.col("run_id") == run_id).drop("run_id"))
        return out

    def full_refresh(self) -> DataFrame:
        """Rebuilds staging and report from all raw rows, replacing both tables whole."""
        staged = stage_rows(self.spark.table(self.raw), self.spark.table(self.lookup)).withColumn(
            "pickup_date", calendar_date(F.col("pickup_datetime"))
        )
        catalog.replace_table(staged, self.staging, f"{self.folder}/staging", ["pickup_date"])
        catalog.replace_table(report_rows(self.spark.table(self.staging)), self.report, f"{self.folder}/report", ["trip_date"])
        return self.spark.table(self.report).select(*REPORT_NAMES)


# ---------------------------------------------------------------- jobs over a folder of tables

def raw_trips_ingest(spark: SparkSession, tables_dir: str, start="2023-10-01", end="2024-03-31",
                     services=("yellow", "green")) -> DataFrame:
    """Appends the range's yellow and green months to a new raw table and returns it."""
    layers = Layers.create(spark, tables_dir, "raw_trips_ingest")
    layers.ingest_raw(start, end, services)
    return spark.table(layers.raw).select(*RAW_NAMES)


def payment_seed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Layers.create(spark, tables_dir, "payment_seed_load").load_lookup()


def _ready(spark, tables_dir, name) -> Layers:
    layers = Layers.create(spark, tables_dir, name)
    layers.ingest_raw("2023-10-01", "2024-03-31")
    layers.load_lookup()
    return layers


def stage_trips(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _ready(spark, tables_dir, "stage_trips").stage(start, end)


def daily_payment_report(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    layers = _ready(spark, tables_dir, "daily_payment_report")
    layers.stage(start, end)
    return layers.build_report(start, end)


def layered_interval_run(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return Layers.create(spark, tables_dir, "layered_interval_run").run_interval(start, end)


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ready(spark, tables_dir, "full_refresh").full_refresh()


def quality_check_report(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Checks of all layers for an interval, over trips staged once beside the staging and report tables.

    Staging keeps a row of every trip, so it has rows in the interval exactly if raw has.
    """
    use_utc(spark)
    start, end = _as_dt(start), _as_dt(end)
    months = months_between(dt.date(2023, 10, 1), dt.date(2024, 3, 1))
    raw = normalized_trips(spark, tables_dir, {s: [file_name(s, m) for m in months] for s in ("yellow", "green")})
    lookup = T.payment_types(spark, tables_dir)
    at = run_folder(spark, "quality_check_report")
    stage_rows(raw, lookup, start, end).write.parquet(at)
    staged = spark.read.parquet(at)
    return layer_checks(lookup, staged, report_rows(staged), staged, start, end)


def current_trips_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored view over the raw table; later appends show without recreating it."""
    layers = Layers.create(spark, tables_dir, "current_trips_view")
    view = catalog.create_view(spark, f"{layers.db}.current_trips", f"SELECT {', '.join(RAW_NAMES)} FROM {layers.raw}")
    layers.ingest_raw("2023-10-01", "2024-03-31")
    return spark.table(view)


# ---------------------------------------------------------------- the same results in DuckDB SQL (for tests)

def _raw_sql(months: list[dt.date]) -> str:
    from cabflow.sources.green_csv import GREEN_TRIPS_SQL

    y = ", ".join(f"'{file_name('yellow', m)}'" for m in months) or "NULL"
    g = ", ".join(f"'{file_name('green', m)}'" for m in months) or "NULL"
    return f"""SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
  PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, fare_amount, payment_type, 'yellow' AS taxi_type
FROM yellow_trips WHERE source_file IN ({y})
UNION ALL
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, payment_type, 'green'
FROM ({GREEN_TRIPS_SQL}) WHERE file_name IN ({g})"""


_RAW_MONTHS = months_between(dt.date(2023, 10, 1), dt.date(2024, 3, 1))
RAW_TRIPS_SQL = _raw_sql(_RAW_MONTHS)
_INTERVAL = "pickup_datetime >= TIMESTAMP '2023-10-01 00:00:00' AND pickup_datetime < TIMESTAMP '2024-04-01 00:00:00'"


def _staged_sql(where: str) -> str:
    return f"""SELECT r.pickup_datetime, r.dropoff_datetime, r.pickup_location_id, r.dropoff_location_id, r.fare_amount,
  r.taxi_type, p.payment_type_name
FROM ({RAW_TRIPS_SQL}) r LEFT JOIN payment_types p ON r.payment_type = p.payment_type_id
WHERE {where}
QUALIFY row_number() OVER (PARTITION BY r.pickup_datetime, r.dropoff_datetime, r.pickup_location_id,
  r.dropoff_location_id, r.fare_amount ORDER BY r.taxi_type NULLS LAST, p.payment_type_name NULLS LAST) = 1"""


def _report_sql(staged: str) -> str:
    return f"""SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, payment_type_name AS payment_type,
  COUNT(*) AS trip_count, CAST(SUM(CAST(fare_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_fare,
  CAST(SUM(CAST(fare_amount AS DECIMAL(38,10))) AS DOUBLE) / COUNT(fare_amount) AS avg_fare
FROM ({staged}) GROUP BY ALL"""


STAGE_TRIPS_SQL = _staged_sql(_INTERVAL.replace("pickup_datetime", "r.pickup_datetime"))
DAILY_PAYMENT_REPORT_SQL = _report_sql(STAGE_TRIPS_SQL)
LAYERED_INTERVAL_RUN_SQL = DAILY_PAYMENT_REPORT_SQL
FULL_REFRESH_SQL = _report_sql(_staged_sql("true"))
CURRENT_TRIPS_VIEW_SQL = RAW_TRIPS_SQL
PAYMENT_SEED_LOAD_SQL = "SELECT CAST(payment_type_id AS INTEGER) AS payment_type_id, payment_type_name FROM payment_types"


def _pk_sql(source: str, keys: list[str]) -> str:
    has_null = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""SELECT coalesce(SUM(n) FILTER (WHERE has_null OR n > 1), 0) FROM (
  SELECT COUNT(*) AS n, bool_or({has_null}) AS has_null FROM ({source}) GROUP BY {", ".join(keys)})"""


QUALITY_CHECK_REPORT_SQL = f"""WITH st AS ({STAGE_TRIPS_SQL}), rep AS ({_report_sql("SELECT * FROM st")}),
c AS (
  SELECT 'payment_types' AS asset, 'not_null' AS "check", 'payment_type_id' AS "column",
    (SELECT COUNT(*) FILTER (WHERE payment_type_id IS NULL) FROM payment_types) AS violations
  UNION ALL SELECT 'payment_types', 'unique', 'payment_type_id',
    (SELECT COUNT(*) - COUNT(DISTINCT payment_type_id) FROM payment_types)
  UNION ALL SELECT 'payment_types', 'not_null', 'payment_type_name',
    (SELECT COUNT(*) FILTER (WHERE payment_type_name IS NULL) FROM payment_types)
  UNION ALL SELECT 'staging', 'not_null', 'pickup_datetime', (SELECT COUNT(*) FILTER (WHERE pickup_datetime IS NULL) FROM st)
  UNION ALL SELECT 'staging', 'primary_key', '{",".join(TRIP_KEY)}', ({_pk_sql("SELECT * FROM st", TRIP_KEY)})
  UNION ALL SELECT 'staging', 'raw_rows_in_interval', NULL,
    (SELECT CASE WHEN COUNT(*) > 0 THEN 0 ELSE 1 END FROM ({RAW_TRIPS_SQL}) WHERE {_INTERVAL})
  UNION ALL SELECT 'report', 'non_negative', 'trip_count', (SELECT COUNT(*) FILTER (WHERE trip_count < 0) FROM rep)
  UNION ALL SELECT 'report', 'primary_key', '{",".join(REPORT_KEY)}', ({_pk_sql("SELECT * FROM rep", REPORT_KEY)}))
SELECT asset, "check", "column", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM c"""
