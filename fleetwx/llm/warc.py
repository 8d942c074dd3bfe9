"""Web archives: pages written as WARC records and read back record by record.

Each record is a gzip member of its own.  A page whose payload another page with
a smaller id has already becomes a revisit record, which holds the HTTP header
alone and names the page that it refers to.  The reader takes an archive
sequentially: it inflates one member after the other, frames the block by its
content length and verifies the digests.

Archives are written through Arrow's file systems, by URI, so the folder may be
on HDFS or in an object store.  Each attempt of a task writes files of its own,
and only the files of successful attempts are listed in the table of archives.

A null payload is an empty one.  Repeated rows of the page that comes first are
responses each.  A null id stays null and comes after all others.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwx.llm.tables import stored
from fleetwx.session import run_folder

ARCHIVE_BYTES = 256 << 20
_READ = 1 << 16  # bytes; what a record leaves of them is copied
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def member(fields: dict[str, str], block: bytes) -> bytes:
    """One WARC record as a gzip member."""
    fields = fields | {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record; ValueError where an archive is damaged."""
    waiting = b""
    while waiting := waiting or stream.read(_READ):
        inflater, record = zlib.decompressobj(wbits=31), bytearray()
        while not inflater.eof:
            if not waiting and not (waiting := stream.read(_READ)):
                raise ValueError("the archive ends within a record")
            try:
                record += inflater.decompress(waiting)
            except zlib.error as error:
                raise ValueError(f"no gzip member: {error}") from error
            waiting = inflater.unused_data
        head, _, rest = bytes(record).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(fields.get("content-length", -1))
        block = rest[:size]
        if not version.startswith("WARC/") or size < 0 or rest[size:] != b"\r\n\r\n":
            raise ValueError("a record's content length does not match its block")
        if fields.get("warc-block-digest") != f"sha256:{hashlib.sha256(block).hexdigest()}":
            raise ValueError("a record's block does not match its digest")
        yield fields, block


def _name(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, path, size, count = None, "", 0, 0
        listed: list[tuple[str, int]] = []
        for batch in batches:
            for page, url, payload, digest, first in zip(*(batch.column(k).to_pylist() for k in range(5))):
                if out is None:
                    path, size, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(path, compression=None)
                target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or _name(page)[1:-1]
                head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
                fields = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": _name(page),
                          "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha256:{digest}",
                          "Content-Type": "application/http; msgtype=response"}
                if first is not None:
                    fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _name(first)}
                record = member(fields, head.encode() + (payload if first is None else b""))
                out.write(record)
                size, count = size + len(record), count + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = listed.append((path, count))
        if out is not None:
            out.close()
            listed.append((path, count))
        if listed:
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in listed]), pa.array([n for _, n in listed], pa.int64())],
                                             ["archive", "records"])
    return run


def write_archives(pages: DataFrame, date: str, folder: str | None = None, least: int = 100) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives; returns ``archive`` and ``records``.

    ``date`` is the records' time in ISO form.  Payloads below ``least`` bytes are
    always stored, as a reference would save nothing.
    """
    folder = folder or run_folder(pages.sparkSession, "archives")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    payloads = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"),
        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    firsts = (payloads.where(F.octet_length("payload") >= least).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = payloads.join(firsts, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.expr("CASE WHEN NOT page_id <=> first THEN first END").alias("first"))
    return stored(rows.mapInArrow(_write(folder, date), "archive string, records long"), "archive-list")


def _read(folder_scheme: str, with_payload: bool):
    def rows(path: str) -> Iterator[tuple]:
        store, _ = fs.FileSystem.from_uri(folder_scheme)
        with store.open_input_stream(path, compression=None) as stream:
            for fields, block in records(stream):
                head, _, payload = block.partition(b"\r\n\r\n")
                digest = fields["warc-payload-digest"].removeprefix("sha256:")
                size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1])
                revisit = fields["warc-type"] == "revisit"
                if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                    raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
                yield (_page(fields["warc-record-id"]), size, digest, fields["warc-type"],
                       _page(fields.get("warc-refers-to")), *[None if revisit else payload] * with_payload)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

        def batch(some: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds)], names[: len(some[0])])

        some, held = [], 0
        for archives in batches:
            for path in archives.column(0).to_pylist():
                for row in rows(path):
                    some.append(row)
                    held += 200 + row[1] * with_payload
                    if held > 8 << 20:
                        yield batch(some)
                        some, held = [], 0
        if some:
            yield batch(some)
    return run


def read_archives(archives: DataFrame, location: str, with_payload: bool = False) -> DataFrame:
    """The records of the archives that ``archives`` lists; ``location`` is any URI in their file system.

    Columns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and, on request, ``payload`` (null for revisits).
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    each = archives.select("archive").repartition(archives.sparkSession.sparkContext.defaultParallelism * 4)
    return each.mapInArrow(_read(location, with_payload), schema + ", payload binary" * with_payload)
