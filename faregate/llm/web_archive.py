"""Web archives (WARC) with a two-level capture index.

Every page becomes one WARC record in a gzip member of its own, so that a record can be
read by range. A payload that another capture already holds is written as a ``revisit``
record, which refers to that capture instead of repeating the bytes.

The index has two levels. Captures are sorted by URL key (host names reversed, so that a
domain's pages lie together) and page id, and written in compressed blocks. A sparse
directory keeps the first entry of each block. A lookup searches the directory by
bisection, reads one block by range, searches it by bisection, and reads the record by
range.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.store import new_folder, open_store
from faregate.llm.words import slices

MIN_REVISIT_BYTES = 1000
BLOCK_ENTRIES = 2000
TASK_BYTES = 128 << 20
NO_ID = -(1 << 63)
ENTRY = "key string, page_id long, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """Sort key of a URL: ``https://www.Example.com/a?b`` gives ``com,example,www)/a?b``.

    A text that is no URL is its own key, a null URL the empty one.
    """
    if not url:
        return ""
    clean = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    try:
        parts = urlsplit(clean)
        host = parts.hostname or ""
    except ValueError:
        return clean
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}" if host else clean


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Pages as (page_id, url, html, digest, refers_to).

    Of equal payloads of at least ``MIN_REVISIT_BYTES``, the one with the largest page_id
    is kept; the others refer to it. A null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html")).withColumn("digest", F.sha1("html"))
    long = F.octet_length("html") >= MIN_REVISIT_BYTES
    newest = (
        rows.where(long).groupBy("digest").agg(F.max("page_id").alias("newest"), F.count("*").alias("n"))
        .where("n > 1").select(F.col("digest").alias("group"), "newest")
    )
    # Short payloads get a key of their own each, so that they spread over all tasks.
    rows = rows.withColumn("group", F.when(long, F.col("digest")).otherwise(F.hex("page_id")))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("newest")), F.col("newest"))
    return rows.join(newest, "group", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))


def warc_record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One compressed record. A revisit keeps the HTTP header of the full payload only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>"]
    if url:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    head += [f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> dict:
    """The headers of a compressed record, its HTTP ``Content-Length`` as ``payload_bytes``, and its payload."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    found = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(found["Content-Length"])].partition(b"\r\n\r\n")
    size = next(line for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    return found | {"payload_bytes": int(size.split(": ")[1]), "payload": payload}


def write_archive(pages: DataFrame, folder: str) -> None:
    """Writes records and capture index of ``pages`` (page_id, url, html) to ``folder``.

    Each task writes files under names of its own; the index names finished ones only.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in slices(batches, "html"):
            out = out or store.open_output_stream(f"{path}/{name}", compression=None)
            entries = []
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                member = warc_record(page_id, url, html.encode(), digest, refers_to, date)
                out.write(member)
                entries.append((url_key(url), NO_ID if page_id is None else page_id, name, at, len(member)))
                at += len(member)
            yield _entries(entries)
        if out:
            out.close()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        name, out, at, held = f"{uuid.uuid4().hex}.index", None, 0, []

        def block(entries: list[tuple]) -> tuple:
            nonlocal at
            packed = zlib.compress("\n".join("\t".join(map(str, e)) for e in entries).encode())
            out.write(packed)
            at += len(packed)
            return (*entries[0][:2], name, at - len(packed), len(packed))

        for batch in batches:
            out = out or store.open_output_stream(f"{path}/{name}", compression=None)
            held += zip(*(c.to_pylist() for c in batch.columns))
            full = len(held) // BLOCK_ENTRIES * BLOCK_ENTRIES
            if full:
                yield _entries([block(held[i : i + BLOCK_ENTRIES]) for i in range(0, full, BLOCK_ENTRIES)])
                held = held[full:]
        if held:
            yield _entries([block(held)])
        if out:
            out.close()

    spark = pages.sparkSession
    mark_revisits(pages).mapInArrow(records, ENTRY).write.parquet(f"{folder}/captures")
    captures = spark.read.schema(ENTRY).parquet(f"{folder}/captures")
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    ordered.mapInArrow(blocks, ENTRY).write.parquet(f"{folder}/directory")


def _entries(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["key", "page_id", "file", "offset", "length"])


class CaptureIndex:
    """Finds and reads captures of an archive folder; keeps the last block it read."""

    def __init__(self, folder: str):
        self.store, self.path = open_store(folder)
        rows = pq.read_table(f"{self.path}/directory", filesystem=self.store).to_pylist()
        self.blocks = sorted((r["key"], r["page_id"], r["file"], r["offset"], r["length"]) for r in rows)
        self.firsts = [b[:2] for b in self.blocks]
        self._open: dict[str, object] = {}
        self._block: tuple[int, list[tuple]] = (-1, [])

    def _read(self, name: str, offset: int, length: int) -> bytes:
        if name not in self._open:
            if len(self._open) >= 64:
                self._open.pop(next(iter(self._open))).close()
            self._open[name] = self.store.open_input_file(f"{self.path}/{name}")
        return self._open[name].read_at(length, offset)

    def _entries_of(self, k: int) -> list[tuple]:
        if self._block[0] != k:
            lines = zlib.decompress(self._read(*self.blocks[k][2:])).decode().split("\n")
            parts = (line.split("\t") for line in lines)
            self._block = k, [(key, int(page), file, int(at), int(n)) for key, page, file, at, n in parts]
        return self._block[1]

    def find(self, url: str | None, page_id: int | None = None) -> Iterator[dict]:
        """The captures of ``url``, or of ``url`` and ``page_id``, as parsed records."""
        wanted = (url_key(url),) if page_id is None else (url_key(url), page_id)
        k = max(0, bisect_left(self.firsts, wanted) - 1)
        while k < len(self.blocks) and self.firsts[k][: len(wanted)] <= wanted:
            entries = self._entries_of(k)
            for entry in entries[bisect_left(entries, wanted) :]:
                if entry[: len(wanted)] != wanted:
                    return
                yield parse_record(self._read(*entry[2:]))
            k += 1


def read_captures(wanted: DataFrame, folder: str) -> DataFrame:
    """Looks up every distinct (url, page_id) of ``wanted`` and describes the records found.

    Size and digest of a response are those of the payload read. ``intact`` tells whether
    they agree with the record's headers. A revisit holds no payload: it is described by
    its headers, and ``intact`` is null. Lookups are made in index order, so that
    neighbours share a block.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            index = index or CaptureIndex(folder)
            rows = []
            for url, page_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for r in index.find(url, NO_ID if page_id is None else page_id):
                    refers = r.get("WARC-Refers-To")
                    told = found = r["payload_bytes"], r["WARC-Payload-Digest"].removeprefix("sha1:")
                    if not refers:
                        found = len(r["payload"]), hashlib.sha1(r["payload"]).hexdigest()
                    rows.append((page_id, *found, r["WARC-Type"], int(refers[10:-1]) if refers else None, None if refers else found == told))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_()]
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"]
    spark = wanted.sparkSession
    size = spark.read.schema(ENTRY).parquet(f"{folder}/captures").agg(F.sum("length")).first()[0] or 0
    # The rows asked for are narrow, so the archive's size has to tell how many tasks read it.
    tasks = max(spark.sparkContext.defaultParallelism, size // TASK_BYTES)
    host = F.reverse(F.split(F.regexp_extract("url", "^[a-z]+://([^/:?#]*)", 1), "[.]"))
    pairs = wanted.select("url", F.col("page_id").cast("long")).distinct()
    ordered = pairs.repartitionByRange(tasks, host, "url", "page_id").sortWithinPartitions(host, "url", "page_id")
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, intact boolean"
    return ordered.mapInArrow(read, schema)


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Writes ``pages`` to an archive in a fresh shared folder and reads every page back by lookup."""
    folder = new_folder(spark, "archive")
    write_archive(pages, folder)
    return read_captures(pages, folder)
