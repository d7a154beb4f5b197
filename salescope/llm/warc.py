"""WARC archives of web pages: a writer with revisit records and a splittable reader.

Every record is a gzip member of its own. The reader cuts archives into byte ranges that tasks scan on
their own: a task looks for the gzip magic, accepts a member if it decodes to a WARC header, and owns the
records that start inside its range, reading past the range's end to finish the last one.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterable, Iterator
from hashlib import sha1

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.session import run_folder, ship_package

#: Bytes of an archive that one reader task scans.
RANGE_BYTES = 8_000_000
MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 18


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member that ends in a zero byte.

    A revisit keeps the HTTP header, which tells the payload's length, and leaves the payload out.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or "about:blank"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(sha1(payload).digest()).decode(),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    member = _gzip(head.encode() + block + b"\r\n\r\n")
    # the last byte is the highest of the length: from 16 MiB on, an empty member follows to end in zero
    return member if member[-1] == 0 else member + _gzip(b"")


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_pages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (BIGINT page_id, url, html) into archives under ``folder``.

    Of equal payloads of at least ``revisit_bytes`` bytes, the row with the smallest page_id is the
    response (rows that repeat this id too) and the others are revisits of it. Null html is an empty
    payload; rows with a null page_id are revisits where a page with an id has their payload.

    Spark's text writer stores the members, so archives appear only when their task has committed and any
    store that Spark writes to will do. Its line separator is the zero byte in which every record ends.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = (
        rows.filter(F.octet_length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .filter("n > 1")
        .select(F.col("digest").alias("shared_digest"), "first_id")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))

    @F.arrow_udf("binary")
    def member(page_id: pa.Array, url: pa.Array, payload: pa.Array, original: pa.Array) -> pa.Array:
        columns = (page_id.to_pylist(), url.to_pylist(), payload.to_pylist(), original.to_pylist())
        return pa.array([record(*row, date)[:-1] for row in zip(*columns, strict=True)], pa.binary())

    linked = rows.join(shared, F.col("digest") == F.col("shared_digest"), "left")
    linked.select(member("page_id", "url", "payload", refers_to).cast("string").alias("value")).write.option("lineSep", "\0").text(folder)


def _open(uri: str):
    store, path = pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
    return store.open_input_file(path)


def members(file, start: int, end: int) -> Iterator[bytes]:
    """The decoded WARC records whose gzip member begins in bytes ``start`` to ``end`` of ``file``."""
    at, data = start, b""  # data: what has been read from ``at`` on

    def more() -> bool:
        nonlocal data
        file.seek(at + len(data))
        new = file.read(_CHUNK)
        data += new
        return bool(new)

    while at < end:
        found = data.find(MAGIC)
        if found < 0:
            skip = max(0, len(data) - len(MAGIC) + 1)
            at, data = at + skip, data[skip:]
            if not more():
                return
            continue
        at, data = at + found, data[found:]
        if at >= end:
            return
        unpack, parts, fed = zlib.decompressobj(31), [], 0
        try:
            while not unpack.eof:
                if fed == len(data) and not more():
                    break
                part = unpack.decompress(data[fed:])
                fed = len(data)
                parts.append(part)
                if sum(map(len, parts[:2])) >= 5 and not b"".join(parts[:2]).startswith(b"WARC/"):
                    raise zlib.error("not a record")
        except zlib.error:
            at, data = at + 1, data[1:]
            continue
        if not unpack.eof:  # the archive breaks off inside this member
            at, data = at + 1, data[1:]
            continue
        used = len(data) - len(unpack.unused_data)
        at, data = at + used, data[used:]
        if whole := b"".join(parts):
            yield whole


def parse(whole: bytes) -> tuple:
    """(page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload) of a record."""
    head, _, block = whole.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = {k: re.search(r"\d+", fields.get(k, "").replace("<urn:page:-", "<urn:page:")) for k in ("WARC-Record-ID", "WARC-Refers-To")}
    ids = [None if m is None else int(m[0]) * (-1 if f"<urn:page:-{m[0]}>" in fields[k] else 1) for k, m in number.items()]
    length = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response":
        digest, length = base64.b32encode(sha1(payload).digest()).decode(), len(payload)
    return ids[0], fields["WARC-Target-URI"], kind, ids[1], digest, length, payload if kind == "response" else None


_FIELDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), _FIELDS.types, strict=True)], schema=_FIELDS)

    for ranges in batches:
        for r in ranges.to_pylist():
            rows, held = [], 0
            with _open(r["path"]) as file:
                for whole in members(file, r["start"], r["end"]):
                    rows.append(parse(whole))
                    held += len(whole)
                    if held > RANGE_BYTES:
                        yield batch(rows)
                        rows, held = [], 0
            if rows:
                yield batch(rows)


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of all archives under ``folder``: page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload.

    Digest and length of a response are those of the payload as read; a revisit has no payload and
    carries the digest and length of the one it refers to. ``folder`` must be in a store that the
    executors can open by its address.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(folder).select("path", "length").filter("length > 0")
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.select("path", start.alias("start")).withColumn("end", F.col("start") + range_bytes)
    tasks = 4 * spark.sparkContext.defaultParallelism
    return ranges.repartition(tasks).mapInArrow(
        _read_ranges, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared work folder and read them back, one row per page."""
    archives = run_folder(spark, "warc")
    write_pages(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
