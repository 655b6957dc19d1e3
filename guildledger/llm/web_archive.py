"""Web pages as WARC 1.1 archives: written in segments, read back and put together again.

A page is stored as the HTTP answer it came in, its body in chunked transfer framing. An answer
longer than a segment continues in further records, which name the first one and their number.
Pages with the same html are stored once; the others are revisits that refer to it.

Archives are read as text with a record start as separator. So Spark streams records on any
storage, compressed or not, and a task holds a few records instead of a whole archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildledger.llm.storage import staged
from guildledger.llm.text_hashing import text_chunks

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
BATCH_BYTES = 1 << 20

_VERSION = b"WARC/1."
_BETWEEN = b"\r\n\r\n"
_START = _BETWEEN + _VERSION
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ANSWER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_RECORD = (
    "record_id string, type string, page_id long, url string, digest string, refers_to string, "
    "origin string, segment int, total long, block binary"
)
_PAGE = (
    "record_id string, record_type string, page_id long, url string, payload_digest string, refers_to string, "
    "payload binary, intact boolean"
)


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def frame_chunks(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``body`` in chunked transfer framing.

    A chunk ends inside any text that would look like the start of a record.
    """
    cuts = {*range(0, len(body), size), len(body)} | {m.start() + len(_BETWEEN) for m in re.finditer(re.escape(_START), body)}
    cuts = sorted(cuts)
    parts = [b"%x\r\n%b\r\n" % (b - a, body[a:b]) for a, b in zip(cuts, cuts[1:])]
    return b"".join([*parts, b"0\r\n\r\n"])


def decode_chunks(framed: bytes) -> bytes | None:
    """The body of a chunked message, or null if its framing is broken."""
    parts, at = [], 0
    while (end := framed.find(b"\r\n", at)) >= 0:
        size = framed[at:end].split(b";")[0].strip()
        if not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            return None
        at, length = end + 2, int(size, 16)
        if not length:
            return b"".join(parts)
        parts.append(framed[at : at + length])
        if framed[at + length : at + length + 2] != b"\r\n":
            return None
        at += length + 2
    return None


def _header(fields: dict[str, object]) -> bytes:
    """The lines of a record header. Line ends inside a value, as in a broken address, become spaces."""
    lines = [f"{k}: {re.sub(r'[\r\n]+', ' ', str(v))}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + _BETWEEN


def _records(page: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    """A page's record, or its first record and the continuations."""
    body = (page["html"] or "").encode()
    common = {"WARC-Date": date, "WARC-Target-URI": page["url"], "Page-ID": page["page_id"]}
    first = {"WARC-Record-ID": f"<urn:uuid:{page['record']}>", **common, "WARC-Payload-Digest": f"sha1:{digest(body)}"}
    kind = {"Content-Type": "application/http;msgtype=response"}
    if page["first"] is not None:
        revisit = {"WARC-Refers-To": f"<urn:uuid:{page['first']}>", "WARC-Profile": _REVISIT}
        block = _ANSWER + b"\r\n"
        yield _header({"WARC-Type": "revisit", **first, **revisit, **kind, "Content-Length": len(block)}) + block
        return
    block = _ANSWER + b"Transfer-Encoding: chunked\r\n\r\n" + frame_chunks(body)
    pieces = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    numbered = {"WARC-Segment-Number": 1} if len(pieces) > 1 else {}
    yield _header({"WARC-Type": "response", **first, **numbered, **kind, "Content-Length": len(pieces[0])}) + pieces[0]
    for number, piece in enumerate(pieces[1:], 2):
        own = {
            "WARC-Type": "continuation", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", **common,
            "WARC-Segment-Origin-ID": first["WARC-Record-ID"], "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(pieces) else None,
        }
        yield _header({**own, "Content-Length": len(piece)}) + piece


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write every page to gzipped archives in the new folder ``path``, one archive per task.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. A null html is empty. Of
    pages with equal html, the one with the largest id is a response and the others revisit it; repeated rows
    have records of their own. Missing ids and addresses are left out of the header.
    """
    html = F.coalesce("html", F.lit(""))
    rows = staged(
        pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.uuid().alias("record"), F.sha1(html.cast("binary")).alias("_same")),
        "pages",
    )
    last = F.max(F.struct("page_id", "record"))["record"].alias("first")
    copied = staged(
        rows.groupBy("_same").agg(last, F.count(F.lit(1)).alias("n")).where("n > 1").select("_same", "first"), "copied-pages"
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        for batch in batches:
            for part in text_chunks(batch, "html", BATCH_BYTES):
                found = [x for page in part.to_pylist() for x in _records(page, date, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["value"])

    first = F.when(F.col("first") != F.col("record"), F.col("first")).alias("first")
    linked = rows.join(copied, "_same", "left").select("page_id", "url", "html", "record", first)
    records = linked.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
    records.write.option("lineSep", _BETWEEN.decode()).option("compression", "gzip").text(path)


def _identifier(value: str | None) -> str | None:
    return value and value.strip("<> ").removeprefix("urn:uuid:")


def parse_records(lines: Iterator[bytes]) -> Iterator[dict]:
    """Records from the pieces of archives between record starts.

    Only ``Content-Length`` tells where a record ends. A piece may hold several records, and a record whose
    content quotes a record start spans several pieces. One that is cut off by the end of its archive is left out.
    """
    left = b""
    for line in lines:
        left = line if line.startswith(_VERSION) else (left and left + _BETWEEN) + _VERSION + line
        while (end := left.find(_BETWEEN)) >= 0:
            pairs = (x.split(":", 1) for x in left[:end].decode("utf-8", "replace").split("\r\n")[1:] if ":" in x)
            header = {k.strip().lower(): v.strip() for k, v in pairs}
            begin = end + len(_BETWEEN)
            stop = begin + int(header.get("content-length", 0))
            if stop > len(left):
                break
            number = lambda name: int(header[name]) if header.get(name, "").lstrip("-").isdigit() else None
            yield {
                "record_id": _identifier(header.get("warc-record-id")), "type": header.get("warc-type"),
                "page_id": number("page-id"), "url": header.get("warc-target-uri"),
                "digest": (header.get("warc-payload-digest") or "").removeprefix("sha1:") or None,
                "refers_to": _identifier(header.get("warc-refers-to")),
                "origin": _identifier(header.get("warc-segment-origin-id")),
                "segment": number("warc-segment-number"), "total": number("warc-segment-total-length"),
                "block": left[begin:stop],
            }
            left = left[stop:].removeprefix(_BETWEEN)


def read_records(spark: SparkSession, path: str, segmented: bool | None = None) -> DataFrame:
    """The records of all archives under ``path``; with ``segmented``, only those that are segments, or that aren't."""
    schema = pa.schema([(k, {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[t]) for k, t in (x.split() for x in _RECORD.split(", "))])

    def read(batches):
        lines = (x.as_py() for batch in batches for x in batch.column("value"))
        found, size = [], 0
        for record in parse_records(lines):
            if segmented is None or segmented == (record["segment"] is not None):
                found.append(record)
                size += len(record["block"])
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(found, schema)
                found, size = [], 0
        yield pa.RecordBatch.from_pylist(found, schema)

    pieces = spark.read.option("lineSep", _START.decode()).text(path)
    return pieces.select(F.col("value").cast("binary")).mapInArrow(read, _RECORD)


def join_segments(segments: DataFrame) -> DataFrame:
    """Segmented records put together: continuations by the record they name, in order of their numbers.

    ``block`` is null if a segment is missing or the lengths don't add up to the total that the last one states.
    """
    by_number = F.sort_array(F.collect_list(F.struct("segment", "block")))
    start = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    joined = segments.groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        *[start(c) for c in ("type", "page_id", "url", "digest", "refers_to")], F.max("total").alias("total"), by_number.alias("parts")
    )
    size = F.aggregate("parts", F.lit(0).cast("long"), lambda n, x: n + F.length(x["block"]))
    numbers = F.transform("parts", lambda x: x["segment"])
    whole = (size == F.col("total")) & (numbers == F.sequence(F.lit(1), F.size("parts")))
    joined_bytes = F.array_join(F.transform("parts", lambda x: x["block"].cast("string")), "").cast("binary")
    return joined.where("type is not null").select(
        "record_id", "type", "page_id", "url", "digest", "refers_to", F.when(whole, joined_bytes).alias("block")
    )


def _payload(block: bytes | None) -> bytes | None:
    """The body of a stored HTTP answer; null if it is incomplete."""
    head, found, body = (block or b"").partition(_BETWEEN)
    if not found:
        return None
    return decode_chunks(body) if re.search(rb"(?im)^transfer-encoding:.*\bchunked", head) else body


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, record_type, page_id, url, payload_digest, refers_to, payload, intact`` for each stored page.

    A revisit has no payload of its own; ``refers_to`` is the record that has it. ``intact`` tells whether all segments
    are there and the payload has the stored digest; the payload of a damaged record is null.
    """

    def decode(batches):
        for batch in batches:
            rows = []
            for x in batch.to_pylist():
                revisit = x["type"] == "revisit"
                payload = None if revisit else _payload(x["block"])
                intact = revisit or payload is not None and x["digest"] in (None, digest(payload))
                rows.append((x["record_id"], x["type"], x["page_id"], x["url"], x["digest"], x["refers_to"], payload if intact else None, intact))
            kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.bool_()]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            names = [x.split()[0] for x in _PAGE.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    whole = read_records(spark, path, segmented=False).drop("origin", "segment", "total")
    return whole.unionByName(join_segments(read_records(spark, path, segmented=True))).where(
        F.col("type").isin("response", "revisit")
    ).mapInArrow(decode, _PAGE)


def page_payloads(pages: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` for each page that :func:`read_pages` returns.

    Both figures describe the whole payload, of a revisit that of the page it refers to, whose id is ``refers_to``.
    """
    size = F.length("payload").cast("long").alias("payload_bytes")
    rows = staged(pages.select("record_id", "record_type", "page_id", "payload_digest", "refers_to", size), "payload-sizes")
    stored = rows.where("record_type = 'response'")
    named = stored.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("_page"), F.col("payload_bytes").alias("_bytes"))
    revisits = rows.where("record_type = 'revisit'").join(named, "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    return stored.select(*columns, F.lit(None).cast("long").alias("refers_to")).union(
        revisits.select("page_id", F.col("_bytes"), "payload_digest", "record_type", F.col("_page"))
    )
