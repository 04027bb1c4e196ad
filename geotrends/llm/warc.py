"""Writing web pages as WARC archives and reading them back in parallel.

An archive holds one gzip member for each record. Pages with equal content are stored once;
the others refer to that record.

Archives are split into byte ranges for reading. A task looks for the three bytes that begin
a gzip member, decodes what follows far enough to see a WARC header, and so tells records
from chance matches. It owns the records that start inside its range and reads the last one
past the range's end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends import session
from geotrends.llm import tables

SMALLEST_SHARED = 1000
SPLIT_BYTES = 128 << 20
READ_BYTES = 1 << 20
DATE = "2000-01-01T00:00:00Z"
MAGIC = b"\x1f\x8b\x08"
ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with the page's response, or with its revisit record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(body)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{ID}{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, path: str, date: str = DATE) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) into archives under ``path``.

    Of pages with equal content of at least ``SMALLEST_SHARED`` bytes, the one with the
    largest id is the response that the others revisit; rows that repeat that id are
    responses too. A null ``html`` is an empty page, a null ``url`` is left out and further
    columns are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.when(
        F.length("payload") >= SMALLEST_SHARED, F.sha1("payload")))
    first = (rows.filter("digest is not null").groupBy("digest")
             .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
             .filter("copies > 1").drop("copies"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                member = record(row["page_id"], row["url"], row["payload"], row["refers_to"], date)
                # The text writer ends each line with a zero byte. That is the last byte of a
                # member's own length field, unless the record is larger than 16 MB; a zero after
                # the member is padding that gzip readers skip.
                yield pa.RecordBatch.from_arrays([pa.array([member.removesuffix(b"\0")], pa.binary())], ["member"])

    refers_to = F.when(F.col("page_id").isNull() | (F.col("response_id") != F.col("page_id")), F.col("response_id"))
    (rows.join(first, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))
     .mapInArrow(pack, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").option("compression", "none").text(path))


def records_between(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and bodies of the records that start at a position from ``start`` to before ``end``."""
    at, data = start, b""
    while at < end:
        if len(data) < len(MAGIC):
            file.seek(at)
            data = file.read(READ_BYTES)
            if len(data) < len(MAGIC):
                return
        found = data.find(MAGIC)
        if found < 0:
            at, data = at + len(data) - len(MAGIC) + 1, b""
            continue
        at, data = at + found, data[found:]
        if at >= end:
            return
        length, plain = _member(file, at, data)
        if plain is None:
            at, data = at + 1, data[1:]
            continue
        head, _, body = plain.partition(b"\r\n\r\n")
        headers = fields(head)
        yield headers, body[:int(headers.get("content-length", len(body)))]
        at, data = at + length, data[length:]


def fields(head: bytes) -> dict[str, str]:
    """The header fields after the first line, with names in lower case; the first of several counts."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").splitlines()[1:]
    pairs = [line.partition(":") for line in lines if ":" in line]
    return {name.strip().lower(): value.strip() for name, _, value in reversed(pairs)}


def _member(file: pa.NativeFile, at: int, data: bytes) -> tuple[int, bytes | None]:
    """Packed length and content of the record at ``at``, where ``data`` begins; None if there is none."""
    unpacker, parts, given = zlib.decompressobj(31), [], 0
    try:
        start = unpacker.decompress(data, 5)
        if not b"WARC/".startswith(start[:5]):
            return 0, None
        parts, given = [start, unpacker.decompress(unpacker.unconsumed_tail)], len(data)
        while not unpacker.eof:
            file.seek(at + given)
            more = file.read(READ_BYTES)
            if not more:
                return 0, None
            parts.append(unpacker.decompress(more))
            given += len(more)
    except zlib.error:
        return 0, None
    plain = b"".join(parts)
    return given - len(unpacker.unused_data), plain if plain.startswith(b"WARC/") else None


def open_file(path: str) -> pa.NativeFile:
    store, inside = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    return store.open_input_file(unquote(inside) if path.startswith("file:") else inside)


def read_archives(spark: SparkSession, path: str, split: int = SPLIT_BYTES) -> DataFrame:
    """The records of all archives under ``path``, also of other writers.

    Columns: record_id, page_id, url, record_type, refers_to_id, refers_to, payload_bytes,
    payload_digest (SHA-1 in hexadecimal) and payload. ``page_id`` and ``refers_to`` are null for ids
    that are not of pages written here. The payload is what follows the HTTP header, as it was
    sent, or the whole content of records without one; it is null for a revisit, whose length
    and digest are those that its headers state, if any. A folder without records gives an
    empty table. The path must be one that pyarrow can open on the executors.
    """
    ranges = (spark.read.format("binaryFile").load(path).filter("length > 0").select(
        "path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split))).alias("start")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                with open_file(part["path"]) as file:
                    for head, body in records_between(file, part["start"], min(part["length"], part["start"] + split)):
                        yield pa.RecordBatch.from_pylist([_row(head, body)], schema)

    schema = pa.schema([("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to_id", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])
    # One task for each range; adaptive execution would put these short rows into one.
    return (ranges.repartition(max(1, ranges.count())).mapInArrow(
        unpack, "record_id string, page_id long, url string, record_type string, refers_to_id string, refers_to long, "
                "payload_bytes long, payload_digest string, payload binary"))


def stated_sha1(head: dict[str, str]) -> str | None:
    """The payload's SHA-1 in hexadecimal, when the record states it in either usual form."""
    kind, _, text = head.get("warc-payload-digest", "").partition(":")
    if kind.lower() != "sha1":
        return None
    return text.lower() if len(text) == 40 else base64.b32decode(text.upper()).hex()


def _row(head: dict[str, str], body: bytes) -> dict:
    def page(record_id: str | None) -> int | None:
        found = re.fullmatch(f"{ID}(-?[0-9]+)", record_id or "")
        return int(found[1]) if found else None

    record_id, refers_to = (head[name].strip("<>") if name in head else None for name in ("warc-record-id", "warc-refers-to"))
    http, payload = {}, body
    if head.get("content-type", "").startswith("application/http"):
        before, _, payload = body.partition(b"\r\n\r\n")
        http = fields(before)
    kind, digest, size = head.get("warc-type"), stated_sha1(head), http.get("content-length", "")
    if kind == "revisit":
        payload, length = None, int(size) if size.isdigit() else None
    else:
        found, length = hashlib.sha1(payload).hexdigest(), len(payload)
        # Digests of parts sent in chunks are taken before they were cut.
        if digest and digest != found and "transfer-encoding" not in http:
            raise ValueError(f"payload of {record_id} does not match its digest")
        digest = found
    return {"record_id": record_id, "page_id": page(record_id), "url": head.get("warc-target-uri"), "record_type": kind,
            "refers_to_id": refers_to, "refers_to": page(refers_to), "payload_digest": digest, "payload_bytes": length,
            "payload": payload}


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives, then list the records that the archives hold."""
    pages = tables.read(spark, folder, "pages")
    path = session.run_folder(spark, "warc")
    write_archives(pages, path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
