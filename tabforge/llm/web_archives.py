"""Keep web pages as WARC records in ZIP packages, and read them back in place.

A package holds ``archive/data.warc.gz``, whose records are compressed one by
one, and ``indexes/index.jsonl`` with each record's place in it; both are stored
uncompressed by ZIP, so a record is one byte range of the package.  Tasks write
and read packages through pyarrow file systems, on local or remote storage.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zipfile
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabforge.llm.zip_reader import stored_members
from tabforge.session import checkpoint_root, scratch_path
from tabforge.sources.tables import read_table

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES = 32_000_000
READ_BYTES = 4_000_000

ROWS_AT_ONCE = 100

RECORD_FIELDS = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
RECORD_SCHEMA = from_arrow_schema(RECORD_FIELDS)


def _record(page_id: int | None, url: str | None, html: str, refers_to: int | None, date: str) -> bytes:
    payload = html.encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + b32encode(sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def _parse_record(raw: bytes) -> dict:
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    http_fields = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    number = lambda urn: int(urn[len("<urn:page:") : -1]) if urn and urn != "<urn:page:>" else None
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and b32encode(sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number(fields.get("WARC-Refers-To")),
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def mark_revisits(pages: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the largest ``page_id`` with an equal payload, where that is another page.

    NULL html is an empty payload.  Payloads under ``min_payload_bytes`` never
    refer to others.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.sha1(payload).alias("digest"))
    latest = (
        keyed.where(F.octet_length("html") >= min_payload_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("latest"), F.min("page_id").alias("first"))
        .where("first < latest")
        .select("digest", "latest")
    )
    return keyed.join(latest, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") < F.col("latest"), F.col("latest")).alias("refers_to")
    )


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages with ``refers_to`` into ZIP packages under ``folder``; returns their paths.

    Every attempt of a task writes files of its own, and only the list of those
    that a finished task reported is kept, so lost executors leave no half-read
    package behind in the result.
    """

    checkpoint_root(pages.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for i in range(0, len(b), ROWS_AT_ONCE) for row in b.slice(i, ROWS_AT_ONCE).to_pylist())
        date, row = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), next(rows, None)
        target, root = fs.FileSystem.from_uri(folder)
        while row is not None:
            name, places, size = f"{uuid.uuid4().hex}.zip", [], 0
            target.create_dir(root, recursive=True)
            with target.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while row is not None and size < PACKAGE_BYTES:
                        places.append((size, archive.write(_record(**row, date=date))))
                        size += places[-1][1]
                        row = next(rows, None)
                package.writestr(INDEX, "".join(json.dumps({"offset": o, "length": n}) + "\n" for o, n in places))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(places)]})

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", "refers_to")
    return pages.mapInArrow(write, "path string, records long").checkpoint()


def _ranges(places: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Neighbouring records to fetch with one read."""
    run: list[tuple[int, int]] = []
    for offset, length in places:
        if run and (offset != sum(run[-1]) or offset + length - run[0][0] > READ_BYTES):
            yield run
            run = []
        run.append((offset, length))
    if run:
        yield run


def read_package(file: io.IOBase) -> Iterator[list[dict]]:
    """All records of an open package, some at a time."""
    members = {m.name: m for m in stored_members(file)}
    file.seek(members[INDEX].data_start)
    lines = file.read(members[INDEX].size).decode().splitlines()
    places = [(p["offset"], p["length"]) for p in map(json.loads, lines)]
    for run in _ranges(places):
        file.seek(members[ARCHIVE].data_start + run[0][0])
        data = file.read(sum(run[-1]) - run[0][0])
        yield [_parse_record(data[o - run[0][0] : o - run[0][0] + n]) for o, n in run]


def read_packages(paths: DataFrame) -> DataFrame:
    """The records of all packages listed in the column ``path``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                source, name = fs.FileSystem.from_uri(path)
                with source.open_input_file(name) as file:
                    for records in read_package(file):
                        yield pa.RecordBatch.from_pylist(records, RECORD_FIELDS)

    return paths.select("path").mapInArrow(read, RECORD_SCHEMA)


def archived_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, storing equal payloads once, and list the records read back from the archives."""
    packages = write_packages(
        mark_revisits(read_table(spark, data_dir, "pages")), scratch_path(spark, "web-archives")
    )
    return read_packages(packages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
