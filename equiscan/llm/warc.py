"""Web archives written from a table of pages and read back as a table of chunks.

A payload of any size is handled in chunks: the writer hashes and compresses
it piece by piece, and the reader turns a record into rows of record id, chunk
number and bytes, each with the length and SHA-1 digest of the payload so far.
So neither side holds a whole archive or another copy of a large record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.llm.tables import map_batches, read_table, save_step
from equiscan.llm.words import string_bytes, text_slices
from equiscan.session import new_run_dir

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
"""Payload bytes after which a task starts another archive."""

_PAGE = "urn:page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK_COLUMNS = ("page_id long, url string, record_type string, refers_to long, chunk long, last boolean, "
                  "payload_bytes long, payload_digest string, data binary")


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with refers_to: the earlier page that has the same payload, or null.

    Of equal payloads of at least ``min_bytes``, the smallest page_id is the
    one referred to. A page without an id refers to none and is never referred
    to; rows that repeat that smallest id are all full records.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("payload", F.sha1(F.col("html").cast("binary")))
    # Each task first finds the smallest id of its own rows, so a payload that very many pages share costs little.
    shared = (pages.filter(F.col("page_id").isNotNull() & (F.octet_length("html") >= min_bytes))
              .groupBy("payload").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
              .filter("last_id > first_id").drop("last_id"))
    return (pages.join(shared, "payload", "left")
            .select("page_id", "url", "html",
                    F.when(F.col("page_id") > F.col("first_id"), F.col("first_id")).alias("refers_to")))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _write_record(out: BinaryIO, page_id: int | None, url: str | None, refers_to: int | None, payload: memoryview) -> None:
    """One record as a gzip member of its own."""
    sha1 = hashlib.sha1()
    for start in range(0, len(payload), CHUNK_BYTES):
        sha1.update(payload[start:start + CHUNK_BYTES])
    stored = payload if refers_to is None else payload[:0]
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <{_PAGE}{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
              f"WARC-Payload-Digest: sha1:{_digest(sha1)}", f"X-Payload-Length: {len(payload)}",
              "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(stored)}"]
    if url is not None:
        header.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        header += [f"WARC-Refers-To: <{_PAGE}{refers_to}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    member = zlib.compressobj(1, zlib.DEFLATED, 31)
    out.write(member.compress(("\r\n".join(header) + "\r\n\r\n").encode()))
    for start in range(0, len(stored), CHUNK_BYTES):
        out.write(member.compress(stored[start:start + CHUNK_BYTES]))
    out.write(member.compress(b"\r\n\r\n") + member.flush())


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) to ``.warc.gz`` files in ``folder``; returns their paths.

    ``folder`` is one that all executors reach. A null html is an empty
    payload. A task that runs again writes files of new names; the returned
    table lists only those of the attempts that count.
    """
    filesystem, path = _open(folder)
    filesystem.create_dir(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, top = _open(folder)
        out, written, paths = None, 0, []
        for batch in text_slices(batches, "html"):
            data, ends = string_bytes(batch.column("html"))
            data, ends = memoryview(data), ends.tolist()
            columns = (batch.column(k).to_pylist() for k in ("page_id", "url", "refers_to"))
            for k, (page_id, url, refers_to) in enumerate(zip(*columns, strict=True)):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, written = filesystem.open_output_stream(f"{top}/{name}", compression=None), 0
                    paths.append(f"{folder}/{name}")
                _write_record(out, page_id, url, refers_to, data[ends[k]:ends[k + 1]])
                written += ends[k + 1] - ends[k]
                if written > ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return save_step(map_batches(mark_revisits(pages, min_revisit_bytes), run, "path string"))


def _page_of(header: dict[str, str], key: str) -> int | None:
    value = header.get(key, "").strip("<>").removeprefix(_PAGE)
    return int(value) if value else None


def _records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], int]]:
    """The header of each record and the length of its block, which the caller reads."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:80]!r}")
        header = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            key, _, value = line.decode().partition(":")
            header[key.lower()] = value.strip()
        yield header, int(header["content-length"])
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {header.get('warc-record-id')} doesn't end where its length says")


def read_chunks(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """The records of archives (a table with the paths) as one row for each chunk of a payload.

    page_id, url, record_type, refers_to, chunk (from 0), last, data, and
    payload_bytes and payload_digest of the payload up to and with this chunk.
    An empty payload is one empty chunk. A revisit is one row without data
    that has the length and digest of the payload it refers to. Without
    ``with_data`` only the last chunk of each record comes, without its bytes.
    A payload that doesn't match its digest raises an error.
    """
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]
    names = [x.split()[0] for x in _CHUNK_COLUMNS.split(", ")]

    def chunks(stream: BinaryIO) -> Iterator[tuple]:
        for header, length in _records(stream):
            about = (_page_of(header, "warc-record-id"), header.get("warc-target-uri"), header["warc-type"],
                     _page_of(header, "warc-refers-to"))
            expected = header["warc-payload-digest"].removeprefix("sha1:")
            if about[2] == "revisit":
                yield *about, 0, True, int(header["x-payload-length"]), expected, None
                continue
            sha1, done, chunk = hashlib.sha1(), 0, 0
            while True:
                data = stream.read(min(CHUNK_BYTES, length - done))
                sha1.update(data)
                done += len(data)
                last = done == length or not data
                if last and _digest(sha1) != expected:
                    raise ValueError(f"payload of page {about[0]} doesn't match its digest")
                if with_data or last:
                    yield *about, chunk, last, done, _digest(sha1), data if with_data else None
                if last:
                    break
                chunk += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x for batch in batches for x in batch.column("path").to_pylist()):
            filesystem, name = _open(path)
            rows, size = [], 0
            with filesystem.open_input_file(name) as file, gzip.GzipFile(fileobj=file) as stream:
                for row in chunks(stream):
                    rows.append(row)
                    size += len(row[-1] or b"") + 200
                    if size > 4 * CHUNK_BYTES:
                        yield _batch(rows, types, names)
                        rows, size = [], 0
            if rows:
                yield _batch(rows, types, names)

    # Paths are short rows that stand for much work, so they are dealt out one by one.
    paths = archives.select("path")
    return map_batches(paths.repartition(max(1, paths.count())), run, _CHUNK_COLUMNS)


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's length and digest, and how it is stored."""
    archives = write_archives(read_table(spark, folder, "pages"), new_run_dir(spark, "warc"))
    return read_chunks(archives, with_data=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
