"""Near-duplicate vectors by cosine similarity, found through binary codes.

Iterative quantisation learns rotations after which the signs of a vector's coordinates are
balanced bits. Vectors that agree in a chunk of their code meet in a bucket; there are as many
chunk tables as a pair at the threshold needs to meet with probability ``RECALL``. Pairs
with close codes are then compared by their original vectors. Vectors of each size have codes
and buckets of their own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildledger.llm.bucket_join import link_similar, with_sizes
from guildledger.llm.storage import bounded_sample, staged

RECALL = 0.97
TRAINING_VECTORS = 5000
ITERATIONS = 30
BUCKET_VECTORS = 32
SLACK = 0.13
MOST_TABLES = 64


def _unit(batch: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length 1 in double precision, and which rows have a usable one."""
    rows = np.zeros((len(batch), size))
    good = np.zeros(len(batch), bool)
    for i, x in enumerate(batch.to_pylist()):
        if x is not None and len(x) == size and None not in x:
            rows[i], good[i] = x, True
    good &= np.isfinite(rows).all(axis=1)
    rows[~good] = 0
    largest = np.abs(rows).max(axis=1, initial=0)
    good &= largest > 0
    rows /= np.where(good, largest, 1)[:, None]
    return rows / np.where(good, np.linalg.norm(rows, axis=1), 1)[:, None], good


def learn_rotations(vectors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean, and ``n`` rotations of the centred vectors that bring them close to their own signs."""
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    random = np.random.default_rng(7)
    found = []
    for _ in range(n):
        rotation = np.linalg.qr(random.normal(size=(vectors.shape[1],) * 2))[0]
        for _ in range(ITERATIONS):
            u, _, v = np.linalg.svd(np.where(centred @ rotation >= 0, 1.0, -1.0).T @ centred)
            rotation = (u @ v).T
        found.append(rotation)
    return mean, np.concatenate(found, axis=1)


@dataclass
class Coder:
    """Binary codes for vectors of one size, cut into ``tables`` chunks of ``width`` bits.

    ``least`` is the share of bits in which nearly all pairs at the threshold agree.
    """

    mean: np.ndarray
    rotations: np.ndarray
    width: int
    tables: int
    least: float


def _agreement(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """The share of bits in which each vector agrees with another one at the threshold.

    Bits come from centred vectors. The closer a vector is to the mean, the wider the angle
    between it and its neighbours becomes by centring.
    """
    spread = ((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1)
    cosine = 1 - (1 - threshold) / np.maximum(spread, 1e-9)
    return 1 - np.arccos(np.clip(cosine, -1, 1)) / math.pi


def _chunks(agree: np.ndarray, total: int) -> tuple[int, int]:
    """Width and number of chunks with which pairs at the threshold meet with probability ``RECALL``.

    Where that takes more than ``MOST_TABLES`` chunks they get shorter, down to one bucket for all vectors.
    """
    for width in range(min(24, max(4, round(math.log2(max(total, 1) / BUCKET_VECTORS + 1)))), 0, -1):
        for tables in range(1, MOST_TABLES + 1):
            if (1 - (1 - agree**width) ** tables).mean() >= RECALL:
                return width, tables
    return 0, 1


def _train(vectors: np.ndarray, total: int, threshold: float) -> Coder:
    agree = _agreement(vectors, threshold)
    width, tables = _chunks(agree, total)
    mean, rotations = learn_rotations(vectors, max(1, math.ceil(tables * width / vectors.shape[1])))
    return Coder(mean, rotations, width, tables, float(np.quantile(agree, 0.01)) - SLACK)


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, size: int | None = None
) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Vectors are compared with
    those of the same number of components; with ``size``, only vectors of that many are. ``n_links`` counts the
    other vectors with cosine ``threshold`` or more, ``component_id`` is the smallest id reachable over
    such links, and ``kept`` marks the vector with that id. Vectors that are null, zero, or hold
    null or non-finite components link with nothing. Equal vectors are handled as one with a count.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    length = F.size("embedding")
    counted = rows.where("embedding is not null").groupBy(length.alias("size")).count().where("size > 0 and count > 1")
    coders: dict[int, Coder] = {}
    for n, total in counted.orderBy("size").collect():
        if size in (None, n):
            sample = bounded_sample(rows.where(length == n), TRAINING_VECTORS, "vec_id", total=total).select("embedding")
            trained, good = _unit(pa.array([r.embedding for r in sample.collect()], pa.list_(pa.float64())), n)
            coders[n] = _train(trained[good] if good.any() else np.eye(1, n), total, threshold)

    def encode(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                sizes = pc.fill_null(pc.list_value_length(part.column("embedding")), 0).to_numpy(zero_copy_only=False)
                units, codes, keys = ([None] * part.num_rows for _ in range(3))
                for n in set(sizes.tolist()) & set(coders):
                    coder, place = coders[n], np.flatnonzero(sizes == n)
                    unit, good = _unit(part.column("embedding").take(pa.array(place)), n)
                    bits = (unit - coder.mean) @ coder.rotations >= 0
                    chunks = bits[:, : coder.tables * coder.width].reshape(len(unit), coder.tables, coder.width)
                    own = chunks @ (1 << np.arange(coder.width)) + (np.arange(coder.tables) << 24) + (n << 32)
                    packed = np.packbits(bits, axis=1)
                    for i in np.flatnonzero(good):
                        k = place[i]
                        units[k], codes[k], keys[k] = unit[i].tobytes(), np.int32(n).tobytes() + packed[i].tobytes(), own[i]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("vec_id"), pa.array(units, pa.binary()), pa.array(codes, pa.binary()),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    names=["vec_id", "unit", "data", "keys"],
                )

    coded = staged(rows.mapInArrow(encode, "vec_id long, unit binary, data binary, keys array<long>"), "codes")
    node = F.xxhash64("unit")
    distinct = staged(
        coded.where("unit is not null").groupBy(node.alias("node"))
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit"),
             F.first("data").alias("data"), F.first("keys").alias("keys")),
        "vectors",
    )
    members = with_sizes(distinct.select("node", F.explode("keys").alias("bucket")))

    def close_codes(data: list[bytes]) -> np.ndarray:
        coder = coders[int(np.frombuffer(data[0][:4], np.int32)[0])]
        signs = np.unpackbits(np.stack([np.frombuffer(x[4:], np.uint8) for x in data]), axis=1)
        signs = signs[:, : coder.rotations.shape[1]].astype(np.float32) * 2 - 1
        return signs @ signs.T >= (2 * coder.least - 1) * signs.shape[1]

    def close_vectors(data: list[bytes]) -> np.ndarray:
        unit = np.stack([np.frombuffer(x) for x in data])
        return unit @ unit.T >= threshold

    counts, components = link_similar(
        members, distinct.select("node", "copies", "data"),
        lambda nodes: distinct.join(nodes, "node").select("node", F.col("unit").alias("data")),
        close_codes, close_vectors,
    )
    known = staged(
        distinct.select("node", "first_id", "copies").join(counts, "node", "left").join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node")),
        "components",
    )
    lowest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = known.join(lowest, "component").select(
        "node", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    plain = coded.select("vec_id", F.when(F.col("unit").isNotNull(), node).alias("node"))
    linked = plain.where("node is not null").join(known, "node").select("vec_id", "n_links", "component_id")
    alone = plain.where("node is null").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
