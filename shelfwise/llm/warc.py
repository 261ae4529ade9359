"""Web pages in WARC archives: a sharded writer and a reader.

Pages are sorted by address over range partitions, and each partition writes
archives that are closed at a compressed size.  Records are gzip members of
their own, with headers and digests made anew from the payload.  A payload that
an earlier page has is stored once; later pages revisit it.

Archives are first written under temporary names.  Only those that a finished
task reports are renamed, and the manifest that lists them is written last, so
readers see either all of them or none, and a task that runs twice does no harm.
"""

from __future__ import annotations

import gzip
import io
import uuid
from base64 import b32encode
from collections.abc import Iterator
from functools import partial
from hashlib import sha1

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.store import small_or_shuffled, stored
from shelfwise.workspace import shared_files

# Compressed size at which an archive is closed, and payload per sorted shard.
ROLL_BYTES = 64 << 20
SHARD_BYTES = 32 << 20
COMPRESSION = 6
PAGE = "urn:page:"
MANIFEST = "shard int, part int, written string, name string, records long, bytes long"


def _record(page_id: int | None, url: str | None, html: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed; with ``refers_to``, a revisit without payload."""
    payload = html.encode()
    digest = b32encode(sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{b32encode(sha1(block).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<{PAGE}{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", COMPRESSION, mtime=0)


def _written(batches: Iterator[pa.RecordBatch], folder: str, roll_bytes: int, date: str) -> Iterator[pa.RecordBatch]:
    files, root = shared_files(folder)
    shard, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
    files.create_dir(f"{root}/temporary")
    out, done = None, []

    def closed() -> None:
        out.close()
        done.append((shard, part, written, f"pages-{shard:05}-{part:05}.warc.gz", records, size))

    part = -1
    for batch in batches:
        for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if out is None:
                part, records, size = part + 1, 0, 0
                written = f"{shard:05}-{part:05}-{attempt}"
                out = files.open_output_stream(f"{root}/temporary/{written}")
            record = _record(page_id, url, html, refers_to, date)
            out.write(record)
            records, size = records + 1, size + len(record)
            if size >= roll_bytes:
                closed()
                out = None
    if out is not None:
        closed()
    if done:
        names = ["shard", "part", "written", "name", "records", "bytes"]
        kinds = [pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*done, strict=True), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names)


def _renamed(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, root = shared_files(folder)
    for batch in batches:
        for written, name in zip(batch["written"].to_pylist(), batch["name"].to_pylist(), strict=True):
            source = f"{root}/temporary/{written}"
            # It is gone if a task that was lost later had renamed it already.
            if files.get_file_info(source).type != FileType.NotFound:
                files.move(source, f"{root}/{name}")
        yield batch


def _each_apart(manifest: DataFrame) -> DataFrame:
    """``manifest`` with about one archive for each task."""
    return manifest.repartition(max(1, manifest.count()))


def write_archives(
    pages: DataFrame,
    folder: str,
    roll_bytes: int = ROLL_BYTES,
    least_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html).

    ``folder`` is a new folder that all executors share; returns its manifest,
    ``(shard, part, written, name, records, bytes)``.  Of the pages with equal
    payloads of ``least_revisit_bytes`` or more, that with the smallest page_id
    is a response and the others revisit it.  ``date`` goes in every record, as
    the table has no time of fetching.

    A null html is an empty payload, a null url an empty address; a page without
    an id is always a response.  Rows with one id and one payload are all
    responses if that id is the smallest.  No rows give a manifest without rows.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"))
    digests = rows.select("page_id", F.octet_length("html").alias("n"), F.sha1("html").alias("digest"))
    large = digests.filter(F.col("n") >= least_revisit_bytes)
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("of"))
    revisits = large.join(firsts.filter("of > 1"), "digest").filter("page_id > refers_to")
    revisits = stored(revisits.select("page_id", "digest", "refers_to").distinct(), "revisits")
    total = digests.agg(F.sum("n")).first()[0] or 0
    linked = rows.withColumn("digest", F.sha1("html")).join(small_or_shuffled(revisits), ["page_id", "digest"], "left")
    in_order = (
        linked.select("page_id", "url", "html", "refers_to")
        .repartitionByRange(total // SHARD_BYTES + 1, "url", "page_id")
        .sortWithinPartitions("url", "page_id")
    )
    write = partial(_written, folder=folder, roll_bytes=roll_bytes, date=date)
    reported = stored(in_order.mapInArrow(write, MANIFEST), "archives")
    manifest = _each_apart(reported).mapInArrow(partial(_renamed, folder=folder), MANIFEST)
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of an archive, one at a time; checks their digests."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
        headers = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(http.lower().partition(b"content-length: ")[2].split(b"\r\n")[0])
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
        response = headers["warc-type"] == "response"
        if response and b32encode(sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload digest differs in {headers['warc-record-id']}")
        page_id, refers_to = (
            headers.get(name, "").strip("<>").removeprefix(PAGE) for name in ("warc-record-id", "warc-refers-to")
        )
        yield (
            int(page_id) if page_id else None,
            headers["warc-target-uri"],
            headers["warc-type"],
            length,
            digest,
            int(refers_to) if refers_to else None,
            payload.decode() if response else None,
        )


PAGE_RECORD = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, html string"
)


def _read(batches: Iterator[pa.RecordBatch], folder: str, with_html: bool) -> Iterator[pa.RecordBatch]:
    files, root = shared_files(folder)
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]
    names = [field.split()[0] for field in PAGE_RECORD.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names)

    for batch in batches:
        for name in batch["name"].to_pylist():
            rows, held = [], 0
            with files.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as archive:
                for record in _records(archive):
                    rows.append(record if with_html else (*record[:6], None))
                    held += record[3] if with_html else 1000
                    if held > 8 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(rows)


def read_archives(spark: SparkSession, folder: str, with_html: bool = True) -> DataFrame:
    """The records of all archives in the manifest of ``folder``.

    Returns ``(page_id, url, record_type, payload_bytes, payload_digest,
    refers_to, html)``.  ``html`` is null for revisits, which have no payload of
    their own, and for all records unless ``with_html``.  Each archive is read
    by one task, record by record; a payload that doesn't match its digest is an
    error.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("name")
    read = partial(_read, folder=folder, with_html=with_html)
    return _each_apart(manifest).mapInArrow(read, PAGE_RECORD)
