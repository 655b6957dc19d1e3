"""Packing documents into training sequences of a fixed length, leaving few gaps.

The plan is made on counts, not on documents: how many pieces there are of each length,
at most ``capacity`` numbers whatever the size of the corpus. It is a list of patterns, each
a handful of lengths that fill one sequence and the number of sequences filled so. Pieces
then take their places by their number among the pieces of the same length.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guildledger.llm.storage import return_free_memory, small_side, staged
from guildledger.llm.text_hashing import text_chunks
from guildledger.llm.tokenization import ENCODE_BYTES, id_type, text_encoder


@dataclass
class PackingPlan:
    """Places for pieces: those of one length lie together, in the order of their patterns.

    Pieces number ``first`` to ``first + times - 1`` of ``length`` go to the sequences from
    ``sequence`` on, one each, at ``offset``.
    """

    length: np.ndarray
    first: np.ndarray
    times: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these numbers among those of their length."""
        span = int(self.first.max(initial=0) + self.times.max(initial=0)) + 1
        row = np.searchsorted(self.length * span + self.first, length * span + number, "right") - 1
        return self.sequence[row] + number - self.first[row], self.offset[row]


def _pair(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """The two available lengths that sum to ``gap``, the longest possible one first."""
    if gap < 2:
        return None
    long = np.arange(gap - 1, (gap + 1) // 2 - 1, -1)
    fits = (counts[long] > 0) & (counts[gap - long] > (long == gap - long))
    return (int(long[k]), int(gap - long[k])) if fits[k := int(fits.argmax())] else None


def _complement(counts: np.ndarray, sums: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that fill ``gap`` exactly.

    ``sums`` marks the lengths that two pieces have summed to at the start; it rules out most
    third pieces without a search.
    """
    if counts[gap] > 0:
        return (gap,)
    if pair := _pair(counts, gap):
        return pair
    for third in (np.flatnonzero((counts[1:gap] > 0) & sums[gap - 1 : 0 : -1])[::-1] + 1).tolist():
        counts[third] -= 1
        pair = _pair(counts, gap - third)
        counts[third] += 1
        if pair:
            return (third, *pair)
    return None


def plan_packing(counts: dict[int, int], capacity: int) -> PackingPlan:
    """Fill sequences from the longest piece down.

    Each gap is filled by an exact complement of one to three pieces while there are any;
    otherwise the longest piece that fits goes in and the rest of the gap is tried again.
    A pattern is used as often as the available pieces allow.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    there = np.flatnonzero(left)
    sums = np.zeros(capacity + 1, bool)
    for length in there.tolist():
        other = there[there <= capacity - length] + length
        sums[other] = True
    taken = np.zeros(capacity + 1, np.int64)
    rows, sequence = [], 0
    for longest in range(capacity, 0, -1):
        while left[longest] > 0:
            chosen, trial = [longest], left.copy()
            trial[longest] -= 1
            while gap := capacity - sum(chosen):
                more = _complement(trial, sums, gap)
                if not more:
                    fitting = np.flatnonzero(trial[1 : gap + 1])
                    if not len(fitting):
                        break
                    more = (int(fitting[-1]) + 1,)
                for length in more:
                    trial[length] -= 1
                chosen += more
            used = np.bincount(chosen, minlength=capacity + 1)
            kinds = np.flatnonzero(used)
            times = int((left[kinds] // used[kinds]).min())
            offset = 0
            for length in chosen:
                rows.append((length, taken[length], times, sequence, offset))
                taken[length] += times
                offset += length
            left[kinds] -= times * used[kinds]
            sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return PackingPlan(*table.T)


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes what is left over. ``task`` and
    ``number`` tell the pieces of one length apart.
    """
    kind = id_type(tokenizer)

    def cut(batches):
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in text_chunks(batch, "text", ENCODE_BYTES):
                ids, lengths = text_encoder(tokenizer).encode(part.column("text"))
                return_free_memory()
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                lengths = lengths + 1
                pieces = -(-lengths // capacity)
                row = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = lengths - (pieces - 1) * capacity
                size = np.where(piece == 0, head[row], capacity)
                start = np.where(piece == 0, 0, head[row] + (piece - 1) * capacity)
                begin = np.cumsum(size) - size
                order = np.argsort(size, kind="stable")
                same = size[order]
                number = np.zeros(len(size), np.int64)
                number[order] = np.arange(len(size)) - np.searchsorted(same, same) + seen[same]
                seen += np.bincount(size, minlength=capacity + 1)
                wide, small = ids.astype("<u4"), ids.astype(kind)
                spans = list(zip(begin.tolist(), (begin + size).tolist()))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(row)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(size, pa.int64()),
                        pa.array([zlib.crc32(wide[a:b]) for a, b in spans], pa.int64()),
                        pa.array([task] * len(row), pa.int32()),
                        pa.array(number, pa.int64()),
                        pa.array([small[a:b].tobytes() for a, b in spans], pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "number", "ids"],
                )
        return_free_memory()

    schema = (
        "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long, ids binary"
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row per
    piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset, ids``, where ``ids``
    holds the piece's token ids as little-endian unsigned integers of the smallest width that fits the
    vocabulary. Every document ends with ``end_id``, so a null or empty text is a piece of
    one token. Rows that repeat an id are packed as documents of their own.
    """
    pieces = staged(cut_pieces(docs, tokenizer, capacity, end_id), "pieces")
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_packing(counts, capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select(
        "task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = pieces.join(small_side(before), ["task", "length"]).withColumn(
        "_place", place("length", F.col("number") + F.col("before"))
    )
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset", "ids"
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, doc_ids, ids``, each in order of offset."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), joined.alias("ids"))
    )
