"""Web archives with a two-level capture index.

Each task writes its pages as one WARC file of separately compressed records. The
captures, sorted by reversed-host URL key, go into index files: compressed blocks of
lines, then a sparse directory with each block's first key. A reader picks the file
and block by binary search, finds the line in the block, and reads just the record's
bytes. Files lie in a folder that all executors share; a repeated task writes a new
file, and only files named by a finished task are ever read."""

from __future__ import annotations

import base64
import bisect
import functools
import gzip
import hashlib
import json
import re
import struct
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.llm.staging import materialize, scratch_path, table

BLOCK_LINES = 2000
CAPTURES = "url_key string, page_id long, digest string, file string, offset long, length long"
INDEXES = "first string, last string, file string"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels reversed, without scheme, www, user or fragment."""
    found = re.match(r"(?i)(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)", url or "")
    if not found:
        return urllib.parse.quote(url or "", safe="%/:?=&,;@+$!*'()~")
    host, _, port = found[1].lower().removeprefix("www.").partition(":")
    rest = urllib.parse.quote(found[2] or "/", safe="%/:?=&,;@+$!*'()~")
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + rest


def record(page: int | None, url: str | None, payload: bytes, keeper: int | None, revisit: bool, date: str) -> bytes:
    """A WARC record; revisits keep the HTTP headers and leave the body out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + urllib.parse.quote(url, safe="%/:?#[]@!$&'()*+,;=~"))
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{keeper}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of one record, payload included where the record has it."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(found[1]) if (found := re.match(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload": None if revisit else payload}


def with_keepers(pages: DataFrame, least: int = 0) -> DataFrame:
    """Mark the page that each equal payload of at least `least` bytes refers to: the largest page_id."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = pages.where(F.octet_length("payload") >= least).groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    joined = pages.join(repeated, "digest", "left")
    return joined.withColumn("revisit", F.col("keeper").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("keeper")))


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write pages (page_id, url, payload, digest, keeper, revisit) as WARC files; returns
    where each capture lies."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        path, offset, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            rows = []
            for p in batch.to_pylist():
                out = out or store.open_output_stream(path, compression=None)
                data = gzip.compress(record(p["page_id"], p["url"], p["payload"], p["keeper"], p["revisit"], date), 3, mtime=0)
                out.write(data)
                rows.append({"url_key": url_key(p["url"]), "page_id": p["page_id"], "digest": p["digest"], "file": path, "offset": offset, "length": len(data)})
                offset += len(data)
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("url_key", pa.string()), ("page_id", pa.int64()), ("digest", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))
        if out:
            out.close()

    return materialize(pages.select("page_id", "url", "payload", "digest", "keeper", "revisit").mapInArrow(write, CAPTURES), "captures")


def line_key(key: str, page: int | None, digest: str) -> str:
    """Orders captures of one URL by page; unique up to repeated rows."""
    return f"{key} {'' if page is None else page} {digest}"


def in_key_order(captures: DataFrame) -> DataFrame:
    key = F.concat_ws(" ", "url_key", F.coalesce(F.col("page_id").cast("string"), F.lit("")), "digest")
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return captures.withColumn("line_key", key).repartitionByRange(parts, "line_key").sortWithinPartitions("line_key")


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str, str]]:
    """Write sorted captures as index files; returns their first keys, last keys and paths
    in order, one entry per file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        path, directory, lines, offset, out, last = f"{root}/{uuid.uuid4().hex}.cdx", [], [], 0, None, ""

        def flush() -> None:
            nonlocal out, offset, lines, last
            if lines:
                out = out or store.open_output_stream(path, compression=None)
                block = zlib.compress(json.dumps(lines).encode(), 6)
                out.write(block)
                directory.append((lines[0][0], offset, len(block)))
                offset, last, lines = offset + len(block), lines[-1][0], []

        for batch in batches:
            for c in batch.to_pylist():
                lines.append((c["line_key"], c["file"], c["offset"], c["length"]))
                if len(lines) == BLOCK_LINES:
                    flush()
        flush()
        if out:
            tail = zlib.compress(json.dumps(directory).encode())
            out.write(tail + struct.pack("<QQ", offset, len(tail)))
            out.close()
            yield pa.RecordBatch.from_pydict({"first": [directory[0][0]], "last": [last], "file": [path]})

    return sorted(tuple(r) for r in in_key_order(captures).mapInArrow(write, INDEXES).collect())


class IndexReader:
    """Finds captures by line key; keeps the directory and block last used."""

    def __init__(self, store: fs.FileSystem, files: list[tuple[str, str, str]]):
        self.store, self.files, self.firsts = store, files, [f[0] for f in files]
        self.directory = functools.lru_cache(maxsize=2)(self._directory)
        self.block = functools.lru_cache(maxsize=2)(self._block)
        self.open = functools.lru_cache(maxsize=64)(store.open_input_file)

    def _directory(self, path: str) -> list[tuple[str, int, int]]:
        file = self.open(path)
        at, size = struct.unpack("<QQ", file.read_at(16, file.size() - 16))
        return json.loads(zlib.decompress(file.read_at(size, at)))

    def _block(self, path: str, at: int, size: int) -> list[tuple[str, str, int, int]]:
        return json.loads(zlib.decompress(self.open(path).read_at(size, at)))

    def find(self, key: str) -> bytes | None:
        """The record of a line key, or None."""
        i = bisect.bisect_right(self.firsts, key) - 1
        if i < 0 or key > self.files[i][1]:
            return None
        path = self.files[i][2]
        directory = self.directory(path)
        _, at, size = directory[bisect.bisect_right(directory, key, key=lambda b: b[0]) - 1]
        lines = self.block(path, at, size)
        j = bisect.bisect_left(lines, key, key=lambda line: line[0])
        if j == len(lines) or lines[j][0] != key:
            return None
        return gzip.decompress(self.open(lines[j][1]).read_at(lines[j][3], lines[j][2]))


def read_captures(wanted: DataFrame, folder: str, files: list[tuple[str, str, str]], payloads: bool = True) -> DataFrame:
    """Look up captures (url_key, page_id, digest) through the index and read their records."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = IndexReader(fs.FileSystem.from_uri(folder)[0], files)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            keys = batch.column("line_key").to_pylist()
            for i in range(0, len(keys), 500):
                records = [reader.find(k) for k in keys[i : i + 500]]
                if None in records:
                    raise ValueError(f"the index lacks capture {keys[i + records.index(None)]}")
                rows = [parse(data) for data in records]
                yield pa.RecordBatch.from_pylist([r if payloads else r | {"payload": None} for r in rows], schema)

    return in_key_order(wanted.select("url_key", "page_id", "digest")).select("line_key").mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive pages, then read every capture back through the index.

    A null html is an empty payload and a null url gets no target header. Repeated rows
    are archived and read each for itself; an empty table gives no rows."""
    captures = write_archives(with_keepers(pages), f"{folder}/archive")
    return read_captures(captures, folder, write_index(captures, f"{folder}/index"), payloads=False)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the web archives say about each page: payload size and digest, and which page holds a repeated payload."""
    return archive_pages(table(spark, folder, "pages"), scratch_path(spark, "web-archive")).drop("payload", "url")
