"""Reading a paged JSON API: recorded responses as a table, or live through a Python data source.

The API returns a JSON array of records per page (``?page=N&per_page=M``); the data
ends at the first empty page (a short page is not the end).

* ``records_from_pages`` - responses already stored one row per page are cut at the
  first empty page and exploded into records with native ``from_json``; this is
  how recorded fetches are replayed at any scale.
* ``PagedApiDataSource`` - a Spark Python data source for a live API.  The driver
  finds the first empty page by doubling and bisection, then page ranges are read
  by executors in parallel; each record comes out as JSON text for ``from_json``.
  That assumes a stable source without gaps; ``sequential`` reads every page in one
  task, in order, and stops at the first empty one.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Fields of one trip record and their Spark types (times arrive as text).
TRIP_RECORD_FIELDS = [
    ("vendor_name", "string"),
    ("Trip_Pickup_DateTime", "timestamp"),
    ("Trip_Dropoff_DateTime", "timestamp"),
    ("Passenger_Count", "bigint"),
    ("Trip_Distance", "double"),
    ("Start_Lon", "double"),
    ("Start_Lat", "double"),
    ("Rate_Code", "string"),
    ("store_and_forward", "string"),
    ("End_Lon", "double"),
    ("End_Lat", "double"),
    ("Payment_Type", "string"),
    ("Fare_Amt", "double"),
    ("surcharge", "double"),
    ("mta_tax", "double"),
    ("Tip_Amt", "double"),
    ("Tolls_Amt", "double"),
    ("Total_Amt", "double"),
]

_JSON_TYPES = {"timestamp": "string"}


def record_schema() -> str:
    return "struct<" + ", ".join(f"`{n}`: {_JSON_TYPES.get(t, t)}" for n, t in TRIP_RECORD_FIELDS) + ">"


def typed_records(df: DataFrame, record: str) -> DataFrame:
    """Expands a struct column of raw records into typed columns (time text to timestamps)."""
    cols = []
    for n, t in TRIP_RECORD_FIELDS:
        c = F.col(f"{record}.`{n}`")
        if t == "timestamp":
            c = F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd HH:mm:ss"))
        cols.append(c.alias(n))
    return df.select(*[c for c in df.columns if c != record], *cols)


def first_empty_page(pages: DataFrame) -> int | None:
    """Number of the first page whose body is an empty JSON array (None if none)."""
    row = pages.where(F.json_array_length("body") == 0).agg(F.min("page")).first()
    return row[0]


def records_from_pages(pages: DataFrame) -> DataFrame:
    """Records of every page before the first empty one, with ``page`` and 0-based ``position``."""
    end = first_empty_page(pages)
    if end is not None:
        pages = pages.where(F.col("page") < F.lit(end))
    parsed = pages.select("page", F.from_json("body", f"array<{record_schema()}>").alias("records"))
    exploded = parsed.select("page", F.posexplode("records").alias("position", "r"))
    return typed_records(exploded.withColumn("position", F.col("position").cast("int")), "r")


class _PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


class PagedApiReader(DataSourceReader):
    def __init__(self, source: "PagedApiDataSource"):
        self.source = source
        self.page_size = int(source.options.get("per_page", "1000"))
        self.pages_per_task = int(source.options.get("pages_per_task", "8"))
        self.sequential = source.options.get("sequential", "true").lower() == "true"

    def _empty(self, page: int) -> bool:
        return len(json.loads(self.source.fetch(page, self.page_size))) == 0

    def partitions(self):
        if self.sequential:
            return [_PageRange(1, -1)]
        # doubling, then bisection, for the first empty page
        hi = 1
        while not self._empty(hi):
            hi *= 2
        lo = hi // 2  # last page known non-empty (0 when page 1 is empty)
        while hi - lo > 1:
            mid = (lo + hi) // 2
            if self._empty(mid):
                hi = mid
            else:
                lo = mid
        last = hi - 1
        step = self.pages_per_task
        return [_PageRange(a, min(a + step - 1, last)) for a in range(1, last + 1, step)] or [_PageRange(1, 0)]

    def read(self, partition: _PageRange):
        page = partition.first
        while partition.last < 0 or page <= partition.last:
            records = json.loads(self.source.fetch(page, self.page_size))
            if not records:
                break
            for i, rec in enumerate(records):
                yield (page, i, json.dumps(rec))
            page += 1


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api").option("url", ...).load()``: ``page, position, record``.

    Options: ``url``, ``per_page`` (1000), ``timeout`` seconds (30), ``pages_per_task``
    (8), ``sequential`` (true; false reads ranges of pages at once).  HTTP errors fail the read.  Subclasses may override
    ``fetch`` to use another transport.
    """

    @classmethod
    def name(cls):
        return "paged_api"

    def schema(self):
        return "page bigint, position int, record string"

    def reader(self, schema):
        return PagedApiReader(self)

    def fetch(self, page: int, per_page: int) -> str:
        url = self.options["url"]
        sep = "&" if "?" in url else "?"
        timeout = float(self.options.get("timeout", "30"))
        with urllib.request.urlopen(f"{url}{sep}page={page}&per_page={per_page}", timeout=timeout) as resp:
            return resp.read().decode("utf-8")


def read_paged_api(spark, source_cls=PagedApiDataSource, **options) -> DataFrame:
    """Typed trip records from a live paged API through ``source_cls``."""
    spark.dataSource.register(source_cls)
    raw = spark.read.format(source_cls.name()).options(**{k: str(v) for k, v in options.items()}).load()
    parsed = raw.select("page", "position", F.from_json("record", record_schema()).alias("r"))
    return typed_records(parsed, "r")
