"""Finding similar items among those that share a bucket.

Items arrive with the buckets they fall into. A pair that shares several buckets is looked
at in the smallest one only, so links can be counted without listing pairs. Buckets beyond
``BUCKET`` items are split into blocks, and every two blocks meet in a task of their own:
nothing is left out however large a group of similar items is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildledger.functions.graph import connected_components
from guildledger.llm.storage import shuffle_partitions, staged

BUCKET = 512

Similar = Callable[[list[bytes]], np.ndarray]


def grouped(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of consecutive rows with the same ``key``, across batch borders."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        table = pa.Table.from_batches([batch])
        for a, b in zip(cuts, cuts[1:]):
            if held and values[a] != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
            last = values[a]
    if held:
        yield pa.concat_tables(held)


def with_sizes(members: DataFrame) -> DataFrame:
    """``members (node, bucket, ...)`` with ``size``, the items in the bucket; lone items go."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return members.join(sizes, "bucket")


def _with_tasks(members: DataFrame) -> DataFrame:
    """``members`` with the ``task`` in which a row meets others of its bucket.

    A bucket with ``size`` above ``BUCKET`` is dealt out as blocks, and every two blocks get a task, marked
    ``across``. Each pair of the bucket is looked at in one of its tasks.
    """
    blocks = F.ceil(F.col("size") / BUCKET).cast("int")
    return (
        members.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("across", F.col("block") != F.col("other"))
        .withColumn("task", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")))
        .drop("other", "size")
    )


def _new_pairs(group: pa.Table, similar: np.ndarray) -> np.ndarray:
    """The similar pairs that belong to this task and share no smaller bucket."""
    similar = similar.copy()
    np.fill_diagonal(similar, False)
    if group.column("across")[0].as_py():
        block = group.column("block").to_numpy()
        similar &= block[:, None] != block[None, :]
    if not similar.any():
        return similar
    buckets = group.column("buckets").combine_chunks()
    bounds = buckets.offsets.to_numpy()
    every, row = buckets.values.to_numpy()[bounds[0] : bounds[-1]], np.repeat(np.arange(len(buckets)), np.diff(bounds))
    earlier = every < group.column("bucket")[0].as_py()
    names, column, times = np.unique(every[earlier], return_inverse=True, return_counts=True)
    shared = times > 1
    if shared.any():
        place = np.cumsum(shared) - 1
        use = shared[column]
        there = np.zeros((len(buckets), int(shared.sum())), np.float32)
        there[row[earlier][use], place[column[use]]] = 1
        similar &= there @ there.T == 0
    return similar


def _lowest(pairs: np.ndarray) -> np.ndarray:
    """For each row, the first row that it reaches over pairs."""
    label = np.arange(len(pairs))
    while True:
        near = np.where(pairs, label, len(pairs)).min(axis=1)
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _by_task(members: DataFrame, items: DataFrame) -> DataFrame:
    rows = members.join(items, "node")
    if "task" not in members.columns:
        rows = _with_tasks(rows)
    return rows.repartition(shuffle_partitions(members), "task").sortWithinPartitions("task")


def link_similar(
    members: DataFrame,
    sketches: DataFrame,
    payload: Callable[[DataFrame], DataFrame],
    maybe: Similar,
    similar: Similar,
) -> tuple[DataFrame, DataFrame]:
    """Links between items that share a bucket.

    ``members (node, bucket, size)`` comes from ``with_sizes``; ``sketches (node, copies, data)`` has a
    short summary of every item and how many equal rows it stands for. ``maybe`` tells from
    summaries which pairs can be similar. Only for items in such pairs, ``payload``
    fetches the full data ``(node, data)``, from which ``similar`` decides.

    Returns ``node, n_links`` (linked rows, copies counted) and ``node, component``, both for linked items.
    """
    members = members.select("node", "bucket", "size").distinct()
    buckets = members.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))
    members = staged(members.join(buckets, "node"), "buckets")
    place = ["node", "bucket", "block", "across", "task"]

    def candidates(batches):
        for group in grouped(batches, "task"):
            found = _new_pairs(group, maybe(group.column("data").to_pylist())).any(axis=1)
            if found.any():
                yield from group.select(place).filter(pa.array(found)).combine_chunks().to_batches()

    chosen = staged(
        _by_task(members, sketches.select("node", "data")).mapInArrow(
            candidates, "node long, bucket long, block int, across boolean, task long"
        ),
        "candidates",
    )
    full = payload(chosen.select("node").distinct()).join(sketches.select("node", "copies"), "node")

    def links(batches):
        for group in grouped(batches, "task"):
            pairs = _new_pairs(group, similar(group.column("data").to_pylist()))
            linked = pairs.any(axis=1)
            if linked.any():
                nodes = group.column("node").to_numpy()
                count = pairs @ group.column("copies").to_numpy().astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(nodes[linked]),
                        pa.array(count[linked].astype(np.int64)),
                        pa.array(nodes[_lowest(pairs)][linked]),
                    ],
                    names=["node", "n_links", "other"],
                )

    found = staged(
        _by_task(chosen.join(members.drop("size"), ["node", "bucket"]), full).mapInArrow(
            links, "node long, n_links long, other long"
        ),
        "similar",
    )
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    pairs = found.select(F.col("node").alias("a"), F.col("other").alias("b"))
    return counts, connected_components(pairs, save=lambda links: staged(links, "links"))
