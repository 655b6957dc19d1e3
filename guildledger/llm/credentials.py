"""Leaked credentials in documents, weak ones only where their other parts stand nearby.

Assigned secrets, access identifiers and long hex strings are reported wherever they occur. A random-looking
string alone proves little. It is reported as ``secret`` only if an access identifier, or
a named client, account, user or key id of any service, lies within ``SCOPE`` characters, and a host or address as ``endpoint`` only if both an
identifier and a secret do.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("assign", "access", "hex")
SCOPE = 400

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
# Access ids of other providers, and fields that name who a secret belongs to.
_PREFIXED = (
    r"\b(?:ASIA[A-Z0-9]{16}|GOOG[A-Z0-9]{16,}|LTAI[A-Za-z0-9]{12,}|AKID[A-Za-z0-9]{13,}|(?:AC|SK)[0-9a-f]{32}"
    r"|[0-9]+-[a-z0-9]{32}\.apps\.googleusercontent\.com)\b"
)
_FIELD = (
    r"(?i:(?:client|account|user|tenant|app|application|key)[_-]?(?:id|name|sid)|account|user|login)"
    r"[\"']? *[:=] *[\"']?[A-Za-z0-9@.+_-]{2,}"
)
_IDENTIFIER = re.compile(f"{_PREFIXED}|{_FIELD}", re.A)
_HEX = re.compile(r"[0-9a-f]{24,}")
_RANDOM = re.compile(r"(?=[A-Za-z0-9+/_=-]{0,200}[0-9])[A-Za-z0-9+/_=-]{20,}")
_ENDPOINT = re.compile(
    r"https?://[^\s\"'<>]+|(?<![@\w.-])[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.(?:com|net|org|io|cloud)(?::[0-9]+)?(?![\w.-])"
)
_MAY_HOLD = r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
_MAY_HOLD += f"|{_PREFIXED}|{_FIELD}"


def _within(starts: np.ndarray, ends: np.ndarray, others: list[tuple[int, int]]) -> np.ndarray:
    """Which intervals have one of the ``others`` within ``SCOPE`` characters."""
    if not others:
        return np.zeros(len(starts), bool)
    first, last = np.array(sorted(others)).T
    furthest = np.maximum.accumulate(last)
    before = np.searchsorted(first, ends + SCOPE, "right")
    return (before > 0) & (furthest[np.maximum(before - 1, 0)] >= starts - SCOPE)


def _linked(found: list[tuple[int, int]], others: list[tuple[int, int]]) -> list[tuple[int, int]]:
    if not found or not others:
        return []
    starts, ends = np.array(found).T
    return [x for x, near in zip(found, _within(starts, ends, others)) if near]


def credential_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of all credentials in one text, in code points, by start and kind."""
    spans = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    access = [m.span() for m in _ACCESS.finditer(text)]
    spans += [(*x, "access") for x in access]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    owners = access + [m.span() for m in _IDENTIFIER.finditer(text)]
    if owners:
        taken = sorted([(a, b) for a, b, _ in spans] + owners)
        starts, ends = np.array(taken).T
        furthest = np.maximum.accumulate(ends)

        def free(a: int, b: int) -> bool:
            before = int(np.searchsorted(starts, b))
            return not before or furthest[before - 1] <= a

        random = [
            m.span() for m in _RANDOM.finditer(text)
            if free(*m.span()) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])
        ]
        secrets = _linked(random, owners)
        known = secrets + [(a, b) for a, b, kind in spans if kind != "access"]
        hosts = [m.span() for m in _ENDPOINT.finditer(text) if free(*m.span())]
        spans += [(*x, "secret") for x in secrets]
        spans += [(*x, "endpoint") for x in _linked(_linked(hosts, owners), known)]
    order = {kind: i for i, kind in enumerate((*BASE_KINDS, "secret", "endpoint"))}
    return sorted(spans, key=lambda x: (x[0], order[x[2]]))


def find_credentials(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, spans``, an array of ``kind, start, end``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Spans count code points, the end is
    exclusive, and spans of different kinds may overlap. A null or empty text has none.
    Repeated rows are reported once each.
    """

    def scan(batches):
        for batch in batches:
            texts = batch.column("text")
            may = pc.fill_null(pc.match_substring_regex(texts, _MAY_HOLD), False).to_pylist()
            spans = [
                [{"kind": k, "start": a, "end": b} for a, b, k in credential_spans(texts[i].as_py())] if m else []
                for i, m in enumerate(may)
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>"
    )
