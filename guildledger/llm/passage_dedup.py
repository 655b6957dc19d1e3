"""Removing passages that already appear in an earlier document.

A window of ``WINDOW`` words goes if its word sequence also starts in a document with a
smaller id. Only anchors are compared across the whole corpus: shorter sequences that start at
cover positions, three in every seven words. The cover is a difference cover, so two equal
windows share an anchor at the same place whatever their positions. Windows around shared anchors
are then extended to full length and compared in turn.

Documents are handled in blocks. What tasks send each other are arrays of hashes for each
block and hash range, not a row for each hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildledger.llm.storage import shuffle_partitions, staged
from guildledger.llm.text_hashing import Words, hash_words, text_chunks

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1

_SENT = "target int, hashes binary, blocks binary, ids binary"


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all documents."""
    hashes, whole = words.sequences(ANCHOR)
    place = np.arange(len(hashes)) - np.repeat(words.bounds[:-1], np.diff(words.bounds))
    chosen = np.flatnonzero(whole & np.isin(place % PERIOD, COVER))
    return chosen, hashes[chosen]


def _near(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each value stands in the sorted array ``known``, or -1."""
    if not len(known):
        return np.full(len(values), -1)
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[place] == values, place, -1)


def _send(target: np.ndarray, hashes: np.ndarray, blocks: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each target with all that goes to it; ``target`` is sorted."""
    cuts = [0, *(np.flatnonzero(np.diff(target)) + 1).tolist(), len(target)]
    spans = [(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]
    if spans:
        arrays = [pa.array([int(target[a]) for a, _ in spans], pa.int32())]
        arrays += [pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for x in (hashes, blocks, ids)]
        yield pa.RecordBatch.from_arrays(arrays, names=["target", "hashes", "blocks", "ids"])


def _by_range(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The hash range, of ``parts`` equal ones, that each hash belongs to."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _first_two(hashes: np.ndarray, blocks: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each hash and block the smallest id and, if there is another, the largest; sorted by hash."""
    order = np.lexsort((ids, blocks, hashes))
    hashes, blocks, ids = hashes[order], blocks[order], ids[order]
    new = np.ones(len(hashes) + 1, bool)
    new[1:-1] = (hashes[1:] != hashes[:-1]) | (blocks[1:] != blocks[:-1])
    first, last = new[:-1], new[1:]
    other = np.zeros(len(hashes), bool)
    starts = np.flatnonzero(first)
    other[last] = ids[last] != ids[starts]
    keep = first | other
    return hashes[keep], blocks[keep], ids[keep]


def _received(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, ...] | None:
    parts = [
        (np.frombuffer(h, np.uint64), np.frombuffer(b, np.int32), np.frombuffer(i, np.int64))
        for batch in batches
        for h, b, i in zip(*(batch.column(c).to_pylist() for c in ("hashes", "blocks", "ids")))
    ]
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else None


def _return_shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell each block which of its hashes occur in several documents, and the smallest id of each."""
    received = _received(batches)
    if received is None:
        return
    hashes, blocks, ids = received
    order = np.lexsort((ids, hashes))
    hashes, blocks, ids = hashes[order], blocks[order], ids[order]
    start = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    size = np.diff(np.append(start, len(hashes)))
    shared = np.repeat(ids[start] != ids[start + size - 1], size)
    lowest = np.repeat(ids[start], size)[shared]
    hashes, blocks = hashes[shared], blocks[shared]
    order = np.argsort(blocks, kind="stable")
    yield from _send(blocks[order], hashes[order], blocks[:0], lowest[order])


def _exchange(sent: DataFrame, parts: int) -> DataFrame:
    """Gather what was sent by hash range and send each block its shared hashes."""
    return sent.repartitionById(parts, F.col("target")).mapInArrow(_return_shared, _SENT)


def _blocks(docs: DataFrame, shared: DataFrame, parts: int) -> DataFrame:
    """Each block's shared hashes followed by its documents, in one partition."""
    nothing: list[Column] = [F.lit(None).cast("binary").alias(c) for c in ("hashes", "ids")]
    texts = docs.select("block", F.lit(1).alias("kind"), "doc_id", "text", *nothing)
    known = shared.select(
        F.col("target").alias("block"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("doc_id"),
        F.lit(None).cast("string").alias("text"), "hashes", "ids",
    )
    return known.union(texts).repartitionById(parts, F.col("block")).sortWithinPartitions("block", "kind")


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Documents in slices, each with its block's shared hashes (sorted) and their smallest ids."""
    block, held, known = None, [], (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    for batch in batches:
        kinds = batch.column("kind").to_numpy() + 2 * batch.column("block").to_numpy().astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(kinds)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            part = batch.slice(a, b - a)
            if not part.num_rows:
                continue
            if (own := part.column("block")[0].as_py()) != block:
                block, held, known = own, [], (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            if part.column("kind")[0].as_py() == 0:
                held += zip(part.column("hashes").to_pylist(), part.column("ids").to_pylist())
                continue
            if held:
                hashes = np.concatenate([np.frombuffer(h, np.uint64) for h, _ in held])
                ids = np.concatenate([np.frombuffer(i, np.int64) for _, i in held])
                hashes, first = np.unique(hashes, return_index=True)
                known, held = (hashes, ids[first]), []
            for texts in text_chunks(part, "text"):
                yield texts, *known


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_sha256, kept_text``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are maximal runs of
    anything but ASCII white space, unchanged. A word goes if a window over it also starts in a
    document with a smaller id; windows are judged on the input. ``kept_text`` has the other words with one
    space between, ``kept_sha256`` is the hash of its UTF-8 bytes. A null text has no words. A row
    without an id counts as later than all others. Rows that repeat an id are one document.
    """
    parts = shuffle_partitions(docs)
    last = np.iinfo(np.int64).max
    docs = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("block"), F.col("doc_id").cast("long"), "text"
    )

    def owners(texts: pa.RecordBatch, words: Words, chosen: np.ndarray) -> np.ndarray:
        ids = texts.column("doc_id").fill_null(last).to_numpy()
        return ids[words.document[chosen]]

    def send_all(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        if found:
            hashes, blocks, ids = _first_two(*(np.concatenate(x) for x in zip(*found)))
            yield from _send(_by_range(hashes, parts), hashes, blocks, ids)

    def anchors(batches):
        found, held = [], 0
        for batch in batches:
            for texts in text_chunks(batch, "text"):
                words = hash_words(texts.column("text"))
                chosen, hashes = _anchors(words)
                blocks = texts.column("block").to_numpy()[words.document[chosen]]
                found.append((hashes, blocks, owners(texts, words, chosen)))
                held += len(hashes)
                if held > 2_000_000:
                    yield from send_all(found)
                    found, held = [], 0
        yield from send_all(found)

    def windows(batches):
        found, held = [], 0
        for texts, shared, _ in _documents(batches):
            words = hash_words(texts.column("text"))
            place, hashes = _anchors(words)
            place = place[_near(hashes, shared) >= 0]
            near = np.zeros(len(words.hashes), bool)
            for back in range(PERIOD):
                near[place[place >= back] - back] = True
            hashes, whole = words.sequences(WINDOW)
            chosen = np.flatnonzero(near & whole)
            blocks = texts.column("block").to_numpy()[words.document[chosen]]
            found.append((hashes[chosen], blocks, owners(texts, words, chosen)))
            held += len(chosen)
            if held > 2_000_000:
                yield from send_all(found)
                found, held = [], 0
        yield from send_all(found)

    def cleaned(batches):
        for texts, shared, lowest in _documents(batches):
            words = hash_words(texts.column("text"))
            hashes, whole = words.sequences(WINDOW)
            place = _near(hashes, shared)
            repeated = whole & (place >= 0)
            chosen = np.flatnonzero(repeated)
            repeated[chosen] = lowest[place[chosen]] < owners(texts, words, chosen)
            covered = np.zeros(len(hashes) + WINDOW, np.int32)
            starts = np.flatnonzero(repeated)
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + WINDOW, -1)
            kept = np.cumsum(covered)[: len(hashes)] == 0
            joined = [
                b" ".join(compress((text or "").encode().split(), kept[a:b].tolist()))
                for text, a, b in zip(texts.column("text").to_pylist(), words.bounds, words.bounds[1:])
            ]
            gone = np.concatenate([[0], np.cumsum(~kept)])
            yield pa.RecordBatch.from_arrays(
                [
                    texts.column("doc_id"),
                    pa.array(np.diff(words.bounds), pa.int64()),
                    pa.array(np.diff(gone[words.bounds]), pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in joined]),
                    pa.array([x.decode() for x in joined]),
                ],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    shared = staged(_exchange(docs.mapInArrow(anchors, _SENT), parts), "anchors")
    repeated = staged(_exchange(_blocks(docs, shared, parts).mapInArrow(windows, _SENT), parts), "windows")
    return _blocks(docs, repeated, parts).mapInArrow(
        cleaned, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )
