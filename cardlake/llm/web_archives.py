"""Web pages in WARC archives, with an index in two levels.

Archives hold one compressed record for each page, so that any record can be
read by itself. The index lists every record under a key, the URL with its host
reversed (``com,example,www)/path``), so that the pages of a site lie together:

* the lower level is the sorted list of keys with the places of their records,
  cut into compressed blocks;
* the upper level, the directory, holds each block's first key. The more
  records there are, the longer the blocks, so the directory stays small.

A look-up searches the directory for the blocks that may hold a key, reads
those blocks, and then just the stretches of the archives that hold the records.

Archives, blocks and directory lie below one folder, which all executors reach.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.store import stored
from cardlake.llm.words import slices

#: Payloads from this many bytes on are written once; equal ones refer to the first.
LEAST_SHARED = 100
#: Records per block at least, and blocks at most.
BLOCK_RECORDS, MOST_BLOCKS = 1_000, 100_000
#: Bytes of a key that the directory keeps.
KEY_BYTES = 128
#: Bytes after which an archive is closed, bytes read at once, and the gap between two records that is read along.
ARCHIVE_BYTES, READ_BYTES, GAP_BYTES = 1 << 30, 8 << 20, 1 << 16

_PLACES = "key string, page_id long, file string, at long, length long"
_DIRECTORY = "first binary, file string, at long, length long"
_RECORDS = (
    "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _at(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path``, and the path in it."""
    if "://" not in path:
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def url_key(url: str) -> F.Column:
    """The column ``url`` as index key. Text without a host is its own key, and null the empty one."""
    parts = r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(.*)$"
    host = F.split(F.lower(F.regexp_extract(url, parts, 1)), r"\.")
    key = F.concat(F.array_join(F.reverse(host), ","), F.lit(")"), F.regexp_extract(url, parts, 2))
    return F.coalesce(F.when(F.col(url).rlike(parts), key).otherwise(F.col(url)), F.lit(""))


def _record(kind: str, page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, written: str) -> bytes:
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if kind == "response":
        body += payload
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {written}",
        f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub("[\r\n]", lambda m: f"%{ord(m[0]):02X}", url))
    if kind == "revisit":
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join([*head, "", ""]).encode() + body + b"\r\n\r\n"


def _parsed(record: bytes) -> list:
    """The columns of ``_RECORDS``. A payload that does not fit its digest is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: ([0-9]+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    page_id, refers_to = (fields.get(f, "").removeprefix("<urn:page:").rstrip(">") for f in ("WARC-Record-ID", "WARC-Refers-To"))
    if fields["WARC-Type"] == "response":
        found = hashlib.sha256(payload).hexdigest()
        if (found, len(payload)) != (digest, size):
            raise ValueError(f"the record of page {page_id} is damaged")
    else:
        payload = None
    return [int(page_id) if page_id else None, fields.get("WARC-Target-URI"), fields["WARC-Type"], digest, size,
            int(refers_to) if refers_to else None, payload]


def _rows(found: list, schema: str) -> pa.RecordBatch:
    types = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*found, strict=True) if found else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def write_web_archives(pages: DataFrame, path: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` of all pages as archives with an index, below the new folder ``path``.

    Of equal payloads of at least ``LEAST_SHARED`` bytes, the page with the
    smallest ``page_id`` gets a response record with the payload; the others are
    revisits that refer to it. All other pages, those without ``page_id``
    included, are responses. A null ``html`` is an empty payload, and a null
    ``url`` leaves out that field. Repeated rows get records of their own.
    Line breaks in a URL are percent-encoded. Other columns are ignored.

    The index names only archives of tasks that ended well; a lost executor may
    leave further files, which nothing refers to.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.cast("binary").alias("html"), F.sha2(html, 256).alias("digest"))
    large = rows.where(F.octet_length("html") >= LEAST_SHARED).select("page_id", "digest")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(firsts, "digest").where("page_id != refers_to").distinct()
    marked = rows.join(revisits, ["page_id", "digest"], "left").withColumn("key", url_key("url"))
    written = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _at(f"{path}/archives")
        system.create_dir(folder, recursive=True)
        file, out, at = "", None, 0
        for batch in (part for b in batches for part in slices(b, "html")):
            places = []
            for page_id, digest, url, payload, refers_to, key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or at >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    file = f"{uuid.uuid4().hex}.warc.gz"
                    out, at = system.open_output_stream(f"{folder}/{file}", compression=None), 0
                kind = "response" if refers_to is None else "revisit"
                packer = zlib.compressobj(wbits=31)
                record = packer.compress(_record(kind, page_id, url, payload, digest, refers_to, written)) + packer.flush()
                out.write(record)
                places.append((key, page_id, file, at, len(record)))
                at += len(record)
            yield _rows(places, _PLACES)
        if out:
            out.close()

    columns = ["page_id", "digest", "url", "html", "refers_to", "key"]
    _write_index(stored(marked.select(columns).mapInArrow(write, _PLACES), "captures"), path)


def _write_index(places: DataFrame, path: str) -> None:
    size = max(BLOCK_RECORDS, -(-places.count() // MOST_BLOCKS))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _at(f"{path}/index")
        system.create_dir(folder, recursive=True)
        file, at, held = f"{uuid.uuid4().hex}.idx.gz", 0, []
        with system.open_output_stream(f"{folder}/{file}", compression=None) as out:

            def close_block() -> pa.RecordBatch:
                block = zlib.compress("\n".join(map(json.dumps, held)).encode())
                out.write(block)
                return _rows([(held[0][0].encode()[:KEY_BYTES], file, at, len(block))], _DIRECTORY)

            for batch in batches:
                for place in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    held.append(place)
                    if len(held) == size:
                        found = close_block()
                        yield found
                        at, held = at + found["length"][0].as_py(), []
            if held:
                yield close_block()

    ordered = places.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id", "file", "at")
    ordered.mapInArrow(write, _DIRECTORY).write.parquet(f"{path}/directory")


def find_captures(spark: SparkSession, path: str, urls: DataFrame) -> DataFrame:
    """Where the records of each ``url`` lie: ``key, page_id, file, at, length``.

    URLs that differ only in scheme or in the case of the host have the same
    records. A null URL finds the pages without one. Repeated URLs count once.
    """
    # The directory has few more rows than MOST_BLOCKS, of KEY_BYTES each.
    directory = spark.read.schema(_DIRECTORY).parquet(f"{path}/directory")
    blocks = sorted((bytes(r["first"]), r["file"], r["at"], r["length"]) for r in directory.collect())
    sent = spark.sparkContext.broadcast(blocks)

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = [b[0] for b in sent.value]
        for batch in batches:
            found = []
            for key in batch["key"].to_pylist():
                start = key.encode()[:KEY_BYTES]
                # The block before the first that starts so may end with the key too.
                found += [(i, key) for i in range(max(0, bisect_left(firsts, start) - 1), bisect_right(firsts, start))]
            yield _rows(found, "block int, key string")

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _at(f"{path}/index")
        current, places = None, {}
        for batch in batches:
            found = []
            for block, key in zip(batch["block"].to_pylist(), batch["key"].to_pylist(), strict=True):
                if block != current:
                    current, places = block, {}
                    _, file, at, length = sent.value[block]
                    with system.open_input_file(f"{folder}/{file}") as data:
                        lines = zlib.decompress(data.read_at(length, at)).decode().split("\n")
                    for place in map(json.loads, lines):
                        places.setdefault(place[0], []).append(place)
                found += places.get(key, [])
            yield _rows(found, _PLACES)

    asked = urls.select(url_key("url").alias("key")).distinct().mapInArrow(find_blocks, "block int, key string")
    return asked.repartition("block").sortWithinPartitions("block", "key").mapInArrow(read_blocks, _PLACES)


def read_captures(path: str, places: DataFrame) -> DataFrame:
    """The records at ``places``, which come from ``find_captures``.

    Columns: ``page_id, url, record_type, payload_digest, payload_bytes,
    refers_to, payload``. A revisit has no payload of its own; digest and bytes
    are those of the page that it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _at(f"{path}/archives")
        opened, data = None, None
        for batch in batches:
            places = list(zip(*(batch[c].to_pylist() for c in ("file", "at", "length")), strict=True))
            i = 0
            while i < len(places):
                file, start, length = places[i]
                end, to = start + length, i + 1
                # Records close to each other are read together.
                while to < len(places) and places[to][0] == file and places[to][1] <= end + GAP_BYTES and sum(places[to][1:]) <= start + READ_BYTES:
                    end, to = max(end, sum(places[to][1:])), to + 1
                if file != opened:
                    opened, data = file, system.open_input_file(f"{folder}/{file}")
                stretch = data.read_at(end - start, start)
                yield _rows([_parsed(zlib.decompress(stretch[a - start : a - start + n], 31)) for _, a, n in places[i:to]], _RECORDS)
                i = to

    places = stored(places, "places")
    tasks = -(-(places.agg(F.sum("length")).first()[0] or 1) // (8 * READ_BYTES))
    together = places.repartition(tasks, "file", F.floor(F.col("at") / (8 * READ_BYTES))).sortWithinPartitions("file", "at")
    return together.select("file", "at", "length").mapInArrow(read, _RECORDS)
