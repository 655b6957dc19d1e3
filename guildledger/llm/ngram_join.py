"""Near-duplicate documents: pairs whose word shingles overlap by a given Jaccard similarity.

The search follows chosen paths. In each run a document goes to the bucket of one of its
shingles, drawn the same way for all documents, so a pair with similarity s meets with
probability s. A bucket that is too large is split again by further drawn shingles. Runs
are repeated until a pair at the threshold is found with probability ``RECALL``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildledger.llm.bucket_join import BUCKET, link_similar, with_sizes
from guildledger.llm.storage import release_worker_memory, staged
from guildledger.llm.text_hashing import hash_words, mix, text_chunks

SHINGLE = 5
RECALL = 0.999
DEPTH = 2
BRANCHES = 2
SKETCH_SHARE = 0.4


def _runs(threshold: float) -> int:
    """Runs needed for ``RECALL``, if every bucket had to be split ``DEPTH`` times."""
    met = threshold * (1 - (1 - threshold) ** BRANCHES) ** DEPTH
    return math.ceil(math.log(1 - RECALL) / math.log(1 - met))


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in a row and each text's number of them.

    Words are compared in lower case. A text of fewer than ``SHINGLE`` words is one shingle;
    a text without words has none.
    """
    words = hash_words(pa.compute.utf8_lower(texts))
    found, whole = words.sequences(SHINGLE)
    counts = np.diff(words.bounds)
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE)).tolist():
        a, b = words.bounds[i], words.bounds[i + 1]
        found[a] = mix(np.array([hash(tuple(words.hashes[a:b].tolist())) & (1 << 63) - 1], np.uint64))[0]
        whole[a] = True
    return found[whole], np.where(counts < SHINGLE, np.minimum(counts, 1), counts - SHINGLE + 1)


def _digests(shingles: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each text's sequence-free collection of shingles."""
    high, low = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    if len(shingles):
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        high[owner[first]] = np.add.reduceat(mix(shingles, 101), first)
        low[owner[first]] = np.add.reduceat(mix(shingles, 102), first)
    return high.view(np.int64), low.view(np.int64)


def _overlap(data: list[bytes], threshold: float) -> np.ndarray:
    """Which sets of 32-bit hashes have at least this Jaccard similarity."""
    sets = [np.frombuffer(x, np.uint32) for x in data]
    sizes = np.array([len(x) for x in sets], np.float64)
    row = np.repeat(np.arange(len(sets)), sizes.astype(int))
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    place, use = np.cumsum(shared) - 1, shared[column]
    row, column = row[use], place[column[use]]
    both = np.zeros((len(sets), len(sets)))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        there = np.zeros((len(sets), 4096), np.float32)
        there[row[a:b], column[a:b] - start] = 1
        both += there @ there.T
    return both >= threshold * (sizes[:, None] + sizes[None, :] - both) - 1e-9


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``n_links`` counts the other
    documents at least ``threshold`` similar, ``class_id`` is the smallest id reachable over links.
    Documents with equal shingles are handled as one with a count, and still linked to each
    other. A text that is null or has no words links with nothing. A row without an id
    links only with rows of equal shingles. Repeated rows are documents of their own.
    """
    runs, per_run = _runs(threshold), 1 + DEPTH * BRANCHES

    def describe(batches):
        release_worker_memory()
        for batch in batches:
            for part in text_chunks(batch, "text"):
                shingles, counts = _shingles(part.column("text"))
                owner = np.repeat(np.arange(len(counts)), counts)
                high, low = _digests(shingles, owner, len(counts))
                drawn = np.zeros((len(counts), runs * per_run), np.uint64)
                filled = counts > 0
                if len(shingles):
                    first = np.flatnonzero(np.diff(owner, prepend=-1))
                    for k in range(runs * per_run):
                        drawn[filled, k] = np.minimum.reduceat(mix(shingles, k + 1), first)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(high),
                        pa.array(low),
                        pa.array([x.tobytes() if f else None for x, f in zip(drawn, filled)], pa.binary()),
                        pa.FixedSizeListArray.from_arrays(
                            pa.array(drawn.view(np.int64).ravel()), runs * per_run
                        ).cast(pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "high", "low", "data", "drawn"],
                )

    ids = docs.select(F.col("doc_id").cast("long"), "text")
    rows = staged(
        ids.mapInArrow(describe, "doc_id long, high long, low long, data binary, drawn array<long>"),
        "shingles",
    )
    distinct = staged(
        rows.where("data is not null")
        .groupBy(F.col("low").alias("node"), "high")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
             F.first("data").alias("data"), F.first("drawn").alias("drawn")),
        "distinct",
    )

    run = distinct.select("node", "drawn", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    at = F.col("run") * per_run
    paths = with_sizes(run.withColumn("bucket", F.xxhash64("run", F.get("drawn", at))))
    settled = []
    for level in range(DEPTH):
        paths = staged(paths, "paths")
        settled.append(paths.where(F.col("size") <= BUCKET).select("node", "bucket", "size"))
        branch = F.explode(F.sequence(F.lit(1), F.lit(BRANCHES))).alias("branch")
        deeper = paths.where(F.col("size") > BUCKET).select("node", "drawn", "run", "bucket", branch)
        drawn = F.get("drawn", at + level * BRANCHES + F.col("branch"))
        paths = with_sizes(
            deeper.withColumn("bucket", F.xxhash64("bucket", "branch", drawn)).drop("branch")
        )
    members = paths.select("node", "bucket", "size")
    for part in settled:
        members = members.union(part)

    def sketched(data: list[bytes]) -> np.ndarray:
        sketch = np.stack([np.frombuffer(x, np.uint64) for x in data])
        same = np.zeros((len(data), len(data)), np.int32)
        for k in range(sketch.shape[1]):
            same += sketch[:, k, None] == sketch[None, :, k]
        return same >= SKETCH_SHARE * sketch.shape[1]

    def shingle_sets(batches):
        release_worker_memory()
        for batch in batches:
            for part in text_chunks(batch, "text"):
                shingles, counts = _shingles(part.column("text"))
                _, low = _digests(shingles, np.repeat(np.arange(len(counts)), counts), len(counts))
                sets = np.split(shingles.astype(np.uint32), np.cumsum(counts)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(low), pa.array([np.unique(x).tobytes() for x in sets], pa.binary())],
                    names=["node", "data"],
                )

    def texts(nodes: DataFrame) -> DataFrame:
        needed = distinct.join(nodes, "node").select(F.col("first_id").alias("doc_id"))
        found = ids.join(needed, "doc_id", "left_semi").mapInArrow(shingle_sets, "node long, data binary")
        return found.groupBy("node").agg(F.first("data").alias("data"))

    counts, classes = link_similar(
        members, distinct.select("node", "copies", "data"), texts, sketched,
        lambda data: _overlap(data, threshold),
    )
    known = distinct.join(counts, "node", "left").join(classes, "node", "left")
    known = staged(
        known.select("node", "high", "first_id", "copies", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                     F.coalesce("component", "node").alias("component")),
        "classes",
    )
    lowest = known.groupBy("component").agg(F.min("first_id").alias("class_id"))
    known = known.join(lowest, "component").select(
        F.col("node").alias("low"), "high", "class_id", (F.col("n_links") + F.col("copies") - 1).alias("n_links")
    )
    plain = rows.select("doc_id", "high", "low", F.col("data").isNotNull().alias("worded"))
    linked = plain.where("worded").join(known, ["low", "high"]).select("doc_id", "class_id", "n_links")
    return linked.union(
        plain.where("not worded").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long"))
    )
