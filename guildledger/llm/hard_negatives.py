"""Hard negatives for contrastive training, chosen by exact integer scores.

For each anchor vector, the nearest vectors of its own label are positives. For each positive, the
nearest vectors of other labels are negatives, but only those within a window below the
positive's score: nearer ones may well be unlabelled positives, farther ones teach little.

Scores are inner products of vectors rounded down to a fixed-point grid, so they are the same on
every machine. Anchors and candidates are dealt into blocks, every anchor block meets
every candidate block in a task, and Strassen's method multiplies the two. Each task keeps the best few
per anchor; these short lists are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildledger.llm.storage import staged

ANCHORS = 512
CANDIDATES = 4096
LEAF = 32
# With components within this bound, a hundredfold sum of 1024 products fits a 64-bit integer.
LARGEST = 1 << 23
_NONE = np.iinfo(np.int64).min


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``, by Strassen's recursion.

    Odd sizes are padded with zeros. Integer sums wrap around alike in every order, so the result is exact
    whenever it fits the type itself.
    """
    rows, columns, size = len(a), len(b), a.shape[1]
    if min(rows, columns, size) <= LEAF:
        return np.einsum("ik,jk->ij", a, b)
    if rows % 2 or columns % 2 or size % 2:
        a = np.pad(a, ((0, rows % 2), (0, size % 2)))
        b = np.pad(b, ((0, columns % 2), (0, size % 2)))
        return multiply(a, b)[:rows, :columns]
    m, n, k = rows // 2, columns // 2, size // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b21, b12, b22 = b[:n, :k], b[:n, k:], b[n:, :k], b[n:, k:]
    out = np.empty((rows, columns), a.dtype)
    both = multiply(a11 + a22, b11 + b22)
    out[:m, :n] = both
    out[m:, n:] = both
    part = multiply(a21 + a22, b11)
    out[m:, :n] = part
    out[m:, n:] -= part
    part = multiply(a11, b12 - b22)
    out[:m, n:] = part
    out[m:, n:] += part
    part = multiply(a22, b21 - b11)
    out[:m, :n] += part
    out[m:, :n] += part
    part = multiply(a11 + a12, b22)
    out[:m, :n] -= part
    out[:m, n:] += part
    out[m:, n:] += multiply(a21 - a11, b11 + b12)
    out[:m, :n] += multiply(a12 - a22, b21 + b22)
    return out


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, the shorter ones padded with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy().astype(np.int64)
    found = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    found[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return found


def _largest(scores: np.ndarray, allowed: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of the ``n`` largest allowed scores of each row; of equal ones, the first columns."""
    left = np.where(allowed, scores, _NONE)
    every = np.arange(len(left))
    for _ in range(n):
        column = left.argmax(axis=1)
        row = np.flatnonzero(left[every, column] > _NONE)
        if not len(row):
            return
        yield row, column[row]
        left[row, column[row]] = _NONE


def _block_scores(table: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """The anchors and the candidates of a block pair, each by id, and their scores."""
    table = table.sort_by("vec_id").combine_chunks()
    anchors, others = table.filter(table["as_anchor"]), table.filter(pc.invert(table["as_anchor"]))
    width = max(pc.max(pc.list_value_length(table["vector"])).as_py() or 0, 1)
    vectors = [_matrix(x["vector"].combine_chunks(), width) for x in (anchors, others)]
    return anchors, others, multiply(*vectors)


def _meet(anchors: DataFrame, others: DataFrame, keys: list[str], pick: Callable, schema: str) -> DataFrame:
    """Run ``pick`` for each pair of an anchor block and a candidate block.

    ``anchors`` and ``others`` hold the number of blocks of both sides as ``anchor_blocks`` and
    ``blocks``; ``keys`` are columns that both sides must share besides.
    """
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    all_of = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = anchors.withColumn("_a", own("anchor_blocks")).withColumn("_b", all_of("blocks"))
    right = others.withColumn("_b", own("blocks")).withColumn("_a", all_of("anchor_blocks"))
    both = left.withColumn("as_anchor", F.lit(True)).unionByName(
        right.withColumn("as_anchor", F.lit(False)), allowMissingColumns=True
    )
    return both.groupBy(*keys, "_a", "_b").applyInArrow(pick, schema)


def _blocks(n: Column, size: int) -> Column:
    return F.greatest(F.ceil(n / size), F.lit(1)).cast("long")


def _best(found: DataFrame, by: list[str], score: str, name: str, n: int) -> DataFrame:
    """Merge the short lists of all blocks: the ``n`` best rows of each key, numbered from 1."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _prepared(vectors: DataFrame, anchor: Column, scale: int) -> DataFrame:
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    grid = F.transform("embedding", lambda x: F.floor(F.least(F.greatest(x * scale, F.lit(-LARGEST)), F.lit(LARGEST))))
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"),
        F.coalesce(anchor, F.lit(False)).alias("is_anchor"),
    )
    usable = rows.where("vec_id is not null and label is not null and embedding is not null").where(~unusable)
    row = F.min(F.struct("label", grid.alias("vector"), "is_anchor")).alias("row")
    return staged(usable.groupBy("vec_id").agg(row).select("vec_id", "row.*"), "grid-vectors")


def nearest_positives(rows: DataFrame, n: int) -> DataFrame:
    """``anchor_id, positive_id, positive_score``: the ``n`` best other rows with the anchor's label."""
    sizes = rows.groupBy("label").agg(
        _blocks(F.count_if("is_anchor"), ANCHORS).alias("anchor_blocks"),
        _blocks(F.count(F.lit(1)), CANDIDATES).alias("blocks"), F.max("is_anchor").alias("_any"),
    )
    sized = rows.join(sizes.where("_any").drop("_any"), "label")

    def pick(table: pa.Table) -> pa.Table:
        anchors, others, scores = _block_scores(table)
        ids, names = anchors["vec_id"].to_numpy(), others["vec_id"].to_numpy()
        found = [
            (ids[row], names[column], scores[row, column])
            for row, column in _largest(scores, ids[:, None] != names, n)
        ]
        columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), columns)))

    found = _meet(
        sized.where("is_anchor"), sized, ["label"], pick, "anchor_id long, positive_id long, positive_score long"
    )
    return _best(found, ["anchor_id"], "positive_score", "positive_id", n).drop("rank")


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
    window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, for rows where ``anchor`` holds.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``. A component x becomes
    ``floor(scale * x)``. Each anchor has up to ``positives`` other rows of its label, each of these up to
    ``negatives`` rows of other labels whose score lies within ``window``, in percent of the
    positive's. Higher scores come first, ties by smaller id; ``rank`` counts from 1. Pairs
    without a negative have no row.

    Rows without an id, label or vector, and vectors with null or non-finite components, take no part. Missing
    components of shorter vectors count as 0. Of rows that repeat an id, the one with the smallest label and
    vector counts. Components are held within ``LARGEST`` steps of the grid.
    """
    rows = _prepared(vectors, anchor, scale)
    n_anchors, n_rows = rows.agg(F.count_if("is_anchor"), F.count(F.lit(1))).first()
    pairs = nearest_positives(rows, positives)
    wanted = pairs.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives")
    )
    sized = rows.withColumn("anchor_blocks", _blocks(F.lit(n_anchors), ANCHORS)).withColumn(
        "blocks", _blocks(F.lit(n_rows), CANDIDATES)
    )
    least, most = window

    def pick(table: pa.Table) -> pa.Table:
        anchors, others, scores = _block_scores(table)
        ids, names = anchors["vec_id"].to_numpy(), others["vec_id"].to_numpy()
        other_label = anchors["label"].to_numpy()[:, None] != others["label"].to_numpy()
        chosen = anchors["positives"].to_pylist()
        found = []
        for k in range(positives):
            has = np.array([i for i, x in enumerate(chosen) if len(x) > k], np.int64)
            if not len(has):
                break
            positive = np.array([chosen[i][k]["positive_id"] for i in has])
            bound = np.array([chosen[i][k]["positive_score"] for i in has])
            own = scores[has]
            inside = (100 * own >= least * bound[:, None]) & (100 * own <= most * bound[:, None])
            for row, column in _largest(own, inside & other_label[has], negatives):
                found.append((ids[has[row]], positive[row], names[column], bound[row], own[row, column]))
        columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 5
        return pa.table(dict(zip(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), columns)))

    anchors = sized.join(wanted.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    found = _meet(
        anchors, sized, [], pick,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
