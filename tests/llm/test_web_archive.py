"""Web archives: what is written is read back. Pages and broken records are made up for the test."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from guildledger.llm import web_archive
from guildledger.llm.storage import share_library
from guildledger.session import work_path

QUOTED = "see\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0"


def test_chunked_framing_round_trip():
    for body in (b"", b"a", bytes(range(256)) * 70, QUOTED.encode() * 3):
        framed = web_archive.frame_chunks(body, 100)
        assert b"\r\n\r\nWARC/1." not in framed
        assert web_archive.decode_chunks(framed) == body
        assert web_archive.decode_chunks(framed[:-5]) is None
    assert web_archive.decode_chunks(b"3;name=x\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert web_archive.decode_chunks(b"zz\r\nabc\r\n0\r\n\r\n") is None


def test_pages_survive_the_archive(spark):
    share_library(spark)
    pages = [
        (1, "http://a.example/", "<p>é</p>", 0), (2, None, None, 0), (3, "", "", 0), (4, "http://a.example/\r\nX: y", QUOTED, 0),
        (5, "http://b.example/", "long ✓ " * 20_000, 0), (6, "http://c.example/", "<p>é</p>", 0), (7, "u", "\r\n\r\n", 0),
        (8, "u", "<p>é</p>", 0), (8, "u", "<p>é</p>", 0), (None, "u", "only", 0),
    ]
    path = work_path(spark, "archives")
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, type int"), path, 5000)
    stored = web_archive.read_pages(spark, path).cache()
    assert stored.where("not intact").count() == 0
    assert web_archive.read_records(spark, path).where("type = 'continuation'").count() > 20
    payloads = {bytes(r.payload).decode() for r in stored.where("record_type = 'response'").collect()}
    assert payloads == {h or "" for _, _, h, _ in pages}
    got = sorted((tuple(r) for r in web_archive.page_payloads(stored).collect()), key=repr)
    last, want, seen = {}, [], set()
    for i, _, html, _ in pages:
        last[html or ""] = max(last.get(html or "", -1), i or -1)
    for i, _, html, _ in pages:
        data = (html or "").encode()
        first = (i or -1) == last[html or ""] and (html or "") not in seen
        if first:
            seen.add(html or "")
        name = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((i, len(data), name, "response" if first else "revisit", None if first else last[html or ""]))
    assert got == sorted(want, key=repr)


def test_foreign_and_damaged_archives(spark, tmp_path):
    share_library(spark)

    def record(kind, name, block, **fields):
        lines = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{name}>", **{k.replace("_", "-"): v for k, v in fields.items()}}
        head = "".join(f"{k}: {v}\r\n" for k, v in lines.items())
        return f"WARC/1.0\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    answer = b"HTTP/1.1 200 OK\r\n\r\n"
    quoting = answer + QUOTED.encode()
    records = [
        record("warcinfo", "i", b"software: other"),
        record("response", "a", quoting),
        record("response", "b", answer + b"part one ", WARC_Segment_Number=1),
        record("continuation", "b3", b"three", WARC_Segment_Number=3, WARC_Segment_Origin_ID="<urn:uuid:b>", WARC_Segment_Total_Length=len(answer) + 18),
        record("continuation", "b2", b"two ", WARC_Segment_Number=2, WARC_Segment_Origin_ID="<urn:uuid:b>"),
        record("response", "c", answer + b"missing ", WARC_Segment_Number=1),
        record("continuation", "c3", b"end", WARC_Segment_Number=3, WARC_Segment_Origin_ID="<urn:uuid:c>", WARC_Segment_Total_Length=99),
        record("response", "d", answer + b"changed", WARC_Payload_Digest="sha1:AAAA"),
    ]
    Path(tmp_path, "one.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in records))
    Path(tmp_path, "two.warc").write_bytes(record("response", "e", answer + b"last") + record("response", "f", answer + b"cut off")[:-20])
    got = {r.record_id: (r.intact, r.payload and bytes(r.payload)) for r in web_archive.read_pages(spark, str(tmp_path)).collect()}
    assert got == {
        "a": (True, QUOTED.encode()), "b": (True, b"part one two three"), "c": (False, None), "d": (False, None), "e": (True, b"last"),
    }


@pytest.mark.parametrize("rows", [[]])
def test_no_pages(spark, rows):
    share_library(spark)
    path = work_path(spark, "archives")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    assert web_archive.page_payloads(web_archive.read_pages(spark, path)).count() == 0
