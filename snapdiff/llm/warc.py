"""Web archives: written by Spark, indexed, and read by byte ranges.

``write_archive`` stores pages as WARC records.  ``index_archive`` notes
where each record lies, with its URL and digest.  ``read_records`` fetches
chosen records: sorted by position, neighbouring ones are read at once.

Records are plain (not compressed), so every record can be read on its own.
Python tasks read the archives through PyArrow's file systems, which reach
local and network folders, S3, Google Cloud Storage and HDFS.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.session import dataset_store

READ_BYTES = 8 << 20
"""Most bytes read at once, unless one record is longer."""
GAP_BYTES = 64 << 10
"""Unwanted bytes between two records that are read along."""
INDEX = ("file string, offset long, length long, record_type string, page_id long, url string, "
         "payload_digest string, refers_to long")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int, url: str | None, html: str | None, response: int, date: str) -> str:
    """A WARC record without the line break that ends it."""
    payload = html or ""
    data = payload.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(data)}\r\n\r\n"
    digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
    again = response != page_id
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if again else 'response'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {''.join((url or 'about:blank').split())}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(http) + (0 if again else len(data))}"]
    if again:
        head[-1:-1] = [f"WARC-Refers-To: <urn:page:{response}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head) + "\r\n\r\n" + http + ("" if again else payload) + "\r\n"


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0,
                  date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` as WARC records, replacing what is in ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with
    the least id becomes a response record and the others revisit it.  A
    null payload is empty, a null URL becomes ``about:blank``.  Page ids
    must not be null and not repeat.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.when(
        F.octet_length(html) >= least_bytes, F.sha2(html, 256)).otherwise(
        F.concat(F.lit("page "), "page_id")).alias("key"))
    first = rows.groupBy("key").agg(F.min("page_id").alias("response"))

    def build(batches):
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "html", "response")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_record(*row, date) for row in zip(*columns)], pa.string())], ["value"])

    (rows.join(first, "key").select("page_id", "url", "html", "response").mapInArrow(build, "value string")
     .write.mode("overwrite").option("lineSep", "\r\n").text(path))


def _open(file: str) -> pa.NativeFile:
    scheme, _, rest = file.partition(":")
    system, path = fs.FileSystem.from_uri({"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + "://"
                                          + ("/" + rest.lstrip("/") if scheme == "file" else rest.lstrip("/")))
    return system.open_input_file(path)


def _heads(file: str, size: int) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Offset, length and header fields of each record of an archive file."""
    with _open(file) as f:
        at, start, block = 0, 0, b""
        while at < size:
            end = block.find(b"\r\n\r\n", at - start)
            if end < 0:
                more = READ_BYTES if at > start or not block else 2 * len(block)
                start, block = at, f.read_at(more, at)
                if (end := block.find(b"\r\n\r\n")) < 0:
                    if at + len(block) >= size:
                        raise ValueError(f"{file} has no whole record at {at}")
                    continue
            lines = block[at - start:end].decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines[1:])
            length = end + 4 - (at - start) + int(fields["Content-Length"]) + 4
            yield at, length, fields
            at += length
            if at >= start + len(block):
                start, block = at, b""


def index_archive(spark: SparkSession, path: str, index_path: str) -> DataFrame:
    """Write and return the position, URL and digest of every record in ``path``."""
    def scan(batches):
        for batch in batches:
            for file, size in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for offset, length, h in _heads(file, size):
                    rows.append((file, offset, length, h["WARC-Type"], _page(h["WARC-Record-ID"]),
                                 h["WARC-Target-URI"], h["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 _page(h.get("WARC-Refers-To"))))
                    if len(rows) == 10_000:
                        yield _rows(rows, schema)
                        rows = []
                yield _rows(rows, schema)

    schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                        ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64())])
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    files.mapInArrow(scan, INDEX).write.mode("overwrite").parquet(index_path)
    return spark.read.schema(INDEX).parquet(index_path)


def _page(urn: str | None) -> int | None:
    return None if urn is None else int(urn.removeprefix("<urn:page:").removesuffix(">"))


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _runs(file: np.ndarray, offset: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut sorted records into runs that are read at once."""
    start = 0
    for i in range(1, len(file) + 1):
        if i == len(file) or file[i] != file[start] or offset[i] - end[i - 1] > GAP_BYTES \
                or end[i] - offset[start] > READ_BYTES:
            yield start, i
            start = i


def read_records(index: DataFrame) -> DataFrame:
    """Add the payload of the records in (a part of) an index.

    Revisit records have an empty one.  A payload that doesn't have the
    digest of its response record is an error.
    """
    def read(batches):
        for batch in batches:
            file = np.array(batch.column("file").to_pylist(), object)
            offset = batch.column("offset").to_numpy()
            end = offset + batch.column("length").to_numpy()
            digest, kind = (batch.column(c).to_pylist() for c in ("payload_digest", "record_type"))
            for a, b in _runs(file, offset, end):
                with _open(file[a]) as f:
                    block = f.read_at(int(end[b - 1] - offset[a]), int(offset[a]))
                payloads = []
                for i in range(a, b):
                    record = block[offset[i] - offset[a]:end[i] - offset[a] - 4]
                    payload = record.split(b"\r\n\r\n", 2)[2]
                    if kind[i] == "response" and base64.b32encode(
                            hashlib.sha1(payload).digest()).decode() != digest[i]:
                        raise ValueError(f"{file[i]} has a damaged record at {offset[i]}")
                    payloads.append(payload)
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, pa.array(payloads, pa.binary())],
                                                 [*batch.schema.names, "payload"])

    return (index.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read, index.withColumn("payload", F.lit(b"")).schema))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's record."""
    store = dataset_store(spark, data_dir)
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), f"{store}/warc")
    index = index_archive(spark, f"{store}/warc", f"{store}/warc_index")
    read = read_records(index).select("page_id", "record_type", "payload_digest", "refers_to",
                                      F.length("payload").cast("long").alias("own_bytes"))
    sizes = read.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "own_bytes")
    responses = read.where("record_type = 'response'")
    revisits = read.where("record_type = 'revisit'").drop("own_bytes").join(sizes, "refers_to")
    return responses.unionByName(revisits).select(
        "page_id", F.col("own_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
