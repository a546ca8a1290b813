"""Web archives: writing WARC files and reading them back, damaged ones too.

Every record is a gzip member of its own, the usual form of compressed archives: a damaged
spot costs one record only. The reader takes whole files, compressed or plain. Where a record
fails its checks, it searches for the next gzip member or version line that starts a valid
record, goes on there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welfarecast.llm.common import stored, table
from welfarecast.session import new_run_dir

# Payloads from this size on are stored once.
REVISIT_BYTES = 100
FILE_BYTES = 16 << 20
_VERSION = b"WARC/1."
_MEMBER = b"\x1f\x8b\x08"
_END = b"\r\n\r\n"
# So many bytes of a gzip member are unpacked at once.
_PIECE = 16 << 10


def _gzip(content: bytes) -> bytes:
    pack = zlib.compressobj(wbits=31)
    return pack.compress(content) + pack.flush()


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte, which is always zero.

    A member ends in the size of its content, whose highest byte is zero below 16 MB; an empty
    member follows larger ones.
    """
    empty = _gzip(b"")
    for batch in batches:
        members = (_gzip(record.as_py().encode()) for record in batch["record"])
        yield pa.record_batch([pa.array([(m + empty if m[-1] else m)[:-1] for m in members], pa.binary())], ["member"])


def write_warc(pages: DataFrame, path: str) -> None:
    """Write a record per page below ``path``, which must not exist.

    ``pages`` has page_id (unique), url and html; null html is an empty payload, and a null
    url leaves out the target line. Of equal payloads of at least ``REVISIT_BYTES`` bytes,
    the page with the smallest id has a response record, the others revisit it.
    """
    html = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", "html", F.octet_length(html).alias("size"), F.sha2(html, 256).alias("digest"))
    first = sized.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    records = sized.join(stored(first, "payloads"), "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    name = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    # White space would break the header line.
    target = F.regexp_replace("url", r"\s", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
                       F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))), F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
                       F.concat(F.lit("WARC-Target-URI: "), target), F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
                       F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first")))),
                       F.lit("Content-Type: application/http; msgtype=response"),
                       F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")))
    record = F.concat(head, F.lit("\r\n\r\n"), http, F.when(revisit, "").otherwise(html))
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    members = records.select(F.concat(record, F.lit("\r\n\r\n")).alias("record")).mapInArrow(_members, "member binary")
    # Text files hold the bytes as they are, and the separator is the last byte of each member.
    (members.repartition(total // FILE_BYTES + 1).select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").text(path))


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, block and end of the record at ``at``, or None if it fails a check."""
    if not data.startswith(_VERSION, at):
        return None
    body = data.find(_END, at) + 4
    if body < 4:
        return None
    headers = _headers(data[at: body - 4])
    length = headers.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,15}", length) or data[body + int(length): body + int(length) + 4] != _END:
        return None
    block = data[body: body + int(length)]
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and digest.startswith("sha256:") and hashlib.sha256(block.partition(_END)[2]).hexdigest() != digest[7:]:
        return None
    return headers, block, body + int(length) + 4


def _member(data: bytes, at: int) -> tuple[list[tuple[dict[str, str] | None, bytes]], int]:
    """Headers and block of all records and gaps in the gzip member at ``at``, and its end;
    nothing and ``at`` if it is damaged or its content has no valid record."""
    unpack, content, end = zlib.decompressobj(31), [], at
    try:
        while end < len(data) and not unpack.eof:
            content.append(unpack.decompress(data[end: end + _PIECE]))
            end = min(end + _PIECE, len(data))
    except zlib.error:
        return [], at
    found = [entry[2:] for entry in salvage(b"".join(content), packed=False)]
    valid = unpack.eof and (not found or any(headers is not None for headers, _ in found))
    return (found, end - len(unpack.unused_data)) if valid else ([], at)


def salvage(data: bytes, packed: bool = True) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """Start, end, headers and block of every record in ``data``, and of every gap between
    them, with None for its headers and no block. What a gzip member holds has the start and
    end of the member; without ``packed``, members are not unpacked."""
    at = gap = 0
    while at < len(data):
        if packed and data.startswith(_MEMBER, at):
            found, end = _member(data, at)
        else:
            record = _record(data, at)
            found, end = ([record[:2]], record[2]) if record else ([], at)
        if end > at:
            if gap < at:
                yield gap, at, None, b""
            for headers, block in found:
                yield at, end, headers, block
            at = gap = end
        else:
            following = [x for x in (data.find(_VERSION, at + 1), data.find(_MEMBER, at + 1)) if x > 0]
            at = min(following, default=len(data))
    if gap < len(data):
        yield gap, len(data), None, b""


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["file", "start", "end", "type", "record_id", "refers_to", "target", "digest", "payload_bytes", "payload"]
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]
    for batch in batches:
        for file, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            rows, held = [], 0
            for start, end, headers, block in salvage(content.as_py()):
                if headers is None:
                    rows.append((file, start, end, "gap", *[None] * 6))
                else:
                    http, _, payload = block.partition(_END)
                    size = _headers(http).get("content-length", "")
                    rows.append((file, start, end, headers.get("warc-type"), headers.get("warc-record-id"), headers.get("warc-refers-to"), headers.get("warc-target-uri"),
                                 headers.get("warc-payload-digest"), int(size) if re.fullmatch(r"[0-9]{1,15}", size) else len(payload), payload))
                held += len(block) + 1000
                if held > 4 << 20:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                    rows, held = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Return the records and gaps of all files at ``path``: file, start, end, type (``gap``
    for bytes that belong to no valid record), record_id, refers_to, target, digest,
    payload_bytes and payload. A revisit has the size and digest of the payload it refers
    to, and an empty payload. Records and gaps in a gzip member have the start and end of the
    member. Each file is read by one task and must fit, unpacked, in its memory."""
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    return files.mapInArrow(_read, "file string, start long, end long, type string, record_id string, refers_to string, target string, digest string, payload_bytes long, payload binary")


def archived_pages_table(spark: SparkSession, root: str) -> DataFrame:
    """The record of every page, as read from the archives written from all pages."""
    path = new_run_dir(spark, "warc")
    write_warc(table(spark, root, "pages"), path)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?[0-9]+)>$", 1).cast("long")
    return (read_warc(spark, path).where("type <> 'gap'")
            .select(page("record_id").alias("page_id"), "payload_bytes", F.expr("substring(digest, 8)").alias("payload_digest"), F.col("type").alias("record_type"), page("refers_to").alias("refers_to")))
