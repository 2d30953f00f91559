"""Archive pages as WARC files with an index, and read selected records back through it.

Every task writes its rows to archives of its own, one gzip member per record, and
returns the index: archive, offset, length, URL and digest.  Records are read by
sorting the wanted index rows and joining neighbouring byte ranges into one read.

An archive counts only once its index rows are committed, so a task that is repeated
after a lost executor writes a new archive and leaves the old one unreferenced.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import run_folder
from cabflow.sources.tables import read_table

ARCHIVE_BYTES = 256 << 20
INDEX = "archive string, offset long, length long, url string, digest string, payload_bytes long"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def sha1_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One gzip member with a response, or with a revisit record that carries no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(page_id)}", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{sha1_digest(payload)}", "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head += [f"WARC-Refers-To: {_urn(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    data = "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def parse_record(member: bytes) -> tuple:
    """The fields of ``RECORDS`` from one gzip member; a response's digest is checked."""
    data = zlib.decompress(member, 31)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    page, refers = (re.search(r"\d+|$", fields.get(f, ""))[0] for f in ("WARC-Record-ID", "WARC-Refers-To"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or sha1_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (
        int(page) if page else None, fields.get("WARC-Target-URI"), fields["WARC-Type"], size, digest,
        int(refers) if refers else None, None if revisit else payload,
    )


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Writes one record per page below ``folder`` and returns the stored index.

    Of pages with equal payloads, the one with the largest id is a response and the
    others are revisits of it; rows that repeat this id are responses too, and so is
    a page whose payload no page with an id has.  A null page is an empty payload.
    Other columns are ignored; no rows give an empty index.
    """
    date = f"{dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
    source = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    copies = source.groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = fs.FileSystem.from_uri(folder)
        store.create_dir(at, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for row in zip(*batch.columns, strict=True):
                page, url, payload, first = (v.as_py() for v in row)
                revisit = first is not None and page != first
                data = record_bytes(page, url, payload, first, revisit, date)
                if out is None or offset > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{at}/{name}", compression=None)
                out.write(data)
                rows.append((name, offset, len(data), url, sha1_digest(payload), len(payload)))
                offset += len(data)
            yield _batch(rows, INDEX)
        if out:
            out.close()

    index = source.join(copies, "digest", "left").select("page_id", "url", "payload", "first_id").mapInArrow(write, INDEX)
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str, task_bytes: int = 64 << 20, gap: int = 64 << 10, most: int = 8 << 20) -> DataFrame:
    """The records of the given index rows, with their payloads (null for revisits).

    Rows are dealt to tasks by archive and offset; within a task, ranges less than
    ``gap`` bytes apart are read together, up to about ``most`` bytes at once.
    """
    total = index.agg(F.sum("length")).first()[0] or 0

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
            for archive, start, end, parts in coalesced(rows, gap, most):
                with store.open_input_file(f"{at}/{archive}") as source:
                    data = source.read_at(end - start, start)
                yield _batch([parse_record(data[o - start : o - start + n]) for o, n in parts], RECORDS)

    dealt = index.select("archive", "offset", "length").repartitionByRange(total // task_bytes + 1, "archive", "offset")
    return dealt.sortWithinPartitions("archive", "offset").mapInArrow(read, RECORDS)


def coalesced(rows: list[tuple[str, int, int]], gap: int, most: int) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Joins sorted ``(archive, offset, length)`` ranges into reads ``(archive, start, end, parts)``."""
    held: tuple | None = None
    for archive, offset, length in rows:
        if held and held[0] == archive and offset - held[2] <= gap and offset + length - held[1] <= most:
            held = (archive, held[1], max(held[2], offset + length), [*held[3], (offset, length)])
        else:
            if held:
                yield held
            held = (archive, offset, offset + length, [(offset, length)])
    if held:
        yield held


def _batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, kinds = zip(*(f.split() for f in fields.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(columns, kinds, strict=True)], names=names)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives and read back: what each record says of its page."""
    folder = run_folder(spark, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    records = read_records(write_archives(read_table(spark, tables_dir, "pages"), folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
