"""Web archives (WARC 1.1): writing pages, and a sequential reader.

Each record is a gzip member of its own.  The writer stores equal payloads once:
the page with the largest id is a response, the others are revisit records that
refer to it.  The reader inflates an archive chunk by chunk, frames records by
their content length and verifies their digests, so its memory is bounded by one
record, not by the archive.

Archives are written by the tasks through Arrow's file systems to a shared folder,
under names that no other attempt of a task uses; the returned list of archives
names only those of attempts that succeeded.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import saved, ready_for_python, table
from ledgerline.session import run_folder, to_uri

#: An archive is closed once it holds so many compressed bytes.
ARCHIVE_BYTES = 1 << 30
#: Effort of the compression, 1 to 9; beyond 3 text shrinks little further.
LEVEL = 3
#: Bytes read at a time.
CHUNK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"


class ArchiveError(ValueError):
    """An archive that is cut off, misframed or fails a digest."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record: str) -> int | None:
    number = record[len("<urn:page:"):-1]
    return int(number) if number else None


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                revisit: bool) -> bytes:
    """One compressed record.  A revisit has the HTTP headers of the page, which
    tell the payload's length, but no payload."""
    digest = sha1_base32(payload)
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode() + (b"" if revisit else payload)
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
               f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {DATE}",
               # A line end would start another header.
               "WARC-Target-URI: " + re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url or ""),
               f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{sha1_base32(block)}"]
    if revisit:
        headers += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    squeeze = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    data = "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return squeeze.compress(data) + squeeze.flush()


@dataclass
class Record:
    headers: dict[str, str]
    """By lower-case name."""
    block: bytes

    def http(self) -> tuple[dict[str, str], bytes]:
        """The HTTP headers and the payload inside the block."""
        head, _, payload = self.block.partition(b"\r\n\r\n")
        return parse_headers(head), payload


def parse_headers(head: bytes) -> dict[str, str]:
    """Headers by lower-case name, without the first line."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> Record:
    """The record in an inflated member; raises if it is not exactly one record
    or a digest is wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    headers = parse_headers(head)
    length = headers.get("content-length", "")
    if not found or not head.startswith(b"WARC/") or not length.isdigit() \
            or rest[int(length):] != b"\r\n\r\n":
        raise ArchiveError("a record's length does not match its content")
    record = Record(headers, rest[:int(length)])
    wanted = {"warc-block-digest": record.block}
    if headers.get("warc-type") == "response":
        wanted["warc-payload-digest"] = record.http()[1]
    for name, content in wanted.items():
        if name in headers and headers[name].partition(":")[2] != sha1_base32(content):
            raise ArchiveError(f"{name} of {headers.get('warc-record-id')} is wrong")
    return record


def read_records(chunks: Iterator[bytes]) -> Iterator[Record]:
    """The records of an archive given in chunks of any size."""
    # The open member has parts as soon as a byte of it has come, inflated or not.
    inflate, parts = zlib.decompressobj(31), []
    for chunk in chunks:
        while chunk:
            parts.append(inflate.decompress(chunk))
            chunk = inflate.unused_data
            if inflate.eof:
                yield parse_record(b"".join(parts))
                inflate, parts = zlib.decompressobj(31), []
    if parts:
        raise ArchiveError("the archive ends inside a record")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) to new
    archives in ``folder``; returns their paths and number of records.

    A null html is an empty payload.  Among equal payloads of at least
    ``min_revisit_bytes`` the row with the largest page_id is the response; of
    repeated rows with that id each is one.  Rows without a page_id count as
    smallest.
    """
    ready_for_python(pages.sparkSession)
    payload = F.coalesce(F.encode(F.col("html").cast("string"), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    # Only payloads that occur more than once take part in the join.
    first = (rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
             .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    target = to_uri(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(target)
        files.create_dir(root, recursive=True)
        out, size, done = None, 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None or size >= archive_bytes:
                    if out is not None:
                        out.close()
                    done.append([f"{uuid.uuid4().hex}.warc.gz", 0])
                    out, size = files.open_output_stream(f"{root}/{done[-1][0]}", compression=None), 0
                record = make_record(row["page_id"], row["url"], row["payload"], row["response_id"], row["revisit"])
                out.write(record)
                size += len(record)
                done[-1][1] += 1
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pydict({"path": pa.array([f"{target}/{name}" for name, _ in done], pa.string()),
                                          "records": pa.array([n for _, n in done], pa.int64())})

    joined = rows.join(first, "digest", "left").select(
        "page_id", "url", "payload", "response_id",
        (F.col("response_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response_id"))).alias("revisit"))
    return saved(joined.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives in column ``path``: page_id, url, record_type,
    refers_to, payload_bytes (of the full payload, also for revisits),
    payload_digest, and with ``payloads`` the payload (null for revisits)."""
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    if payloads:
        names, kinds, schema = [*names, "payload"], [*kinds, pa.binary()], schema + ", payload binary"

    def row(record: Record) -> tuple:
        headers, (http, payload) = record.headers, record.http()
        revisit = headers["warc-type"] == "revisit"
        return (page_of(headers["warc-record-id"]), headers["warc-target-uri"], headers["warc-type"],
                page_of(headers["warc-refers-to"]) if revisit else None, int(http["content-length"]),
                headers["warc-payload-digest"].partition(":")[2], None if revisit else payload)[:len(names)]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in batches:
            for path in paths.column("path").to_pylist():
                files, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with files.open_input_stream(name, compression=None) as stream:
                    for record in read_records(iter(lambda: stream.read(CHUNK), b"")):
                        rows.append(row(record))
                        size += len(record.block) * payloads + 200
                        if size > 8 * CHUNK:
                            yield batch(rows)
                            rows, size = [], 0
                if rows:
                    yield batch(rows)

    # A task for each archive; paths are too short for Spark to spread them by size.
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, schema)


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and list what the archives hold."""
    archives = write_archives(table(spark, data_dir, "pages"), run_folder(spark, "warc"))
    return read_archives(archives, payloads=False)
