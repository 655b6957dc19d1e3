"""Documents as compressed token ids, with an index for reading one document alone.

A token file set is a folder with two Parquet tables:

* ``dictionary``: one row with the shared zstandard dictionary and its hash.
* ``blocks``: documents in ascending id order, about ``BLOCK_BYTES`` of compressed ids a
  row. Every document is a zstandard frame of its own. A row keeps the frames joined, the
  offset of each frame, the ids and token counts of its documents, and the hash of the
  dictionary that its frames need.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guildledger.llm.storage import bounded_sample, shuffle_partitions
from guildledger.llm.text_hashing import text_chunks
from guildledger.llm.tokenization import ENCODE_BYTES, id_type, text_encoder

BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 64 << 10
DICTIONARY_DOCUMENTS = 1000
LEVEL = 3

_BLOCKS = (
    "shard int, block int, first_id long, last_id long, dictionary string, width int, tokens long, "
    "doc_ids array<long>, counts array<long>, offsets array<long>, frames binary"
)


def _encoded(
    batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int
) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Document ids and their token ids, the end id included."""
    kind = id_type(tokenizer)
    for batch in batches:
        for part in text_chunks(batch, "text", ENCODE_BYTES):
            ids, lengths = text_encoder(tokenizer).encode(part.column("text"))
            ends = np.cumsum(lengths)
            ids = np.insert(ids, ends, end_id).astype(kind)
            yield part.column("doc_id").to_pylist(), np.split(ids, (ends + np.arange(1, len(ends) + 1))[:-1])


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A dictionary trained on the id arrays of ``DICTIONARY_DOCUMENTS`` documents.

    About as many are chosen by a hash of id and text, so the same table
    always gives the same dictionary and only the chosen texts are moved. With too few documents to train on, their ids
    themselves are the dictionary.
    """
    sample = bounded_sample(docs, DICTIONARY_DOCUMENTS, "doc_id", "text")

    def serialized(batches):
        for _, ids in _encoded(batches, tokenizer, end_id):
            yield pa.RecordBatch.from_pydict({"ids": pa.array([x.tobytes() for x in ids], pa.binary())})

    rows = [bytes(r.ids) for r in sample.mapInArrow(serialized, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, rows).as_bytes()
    except zstandard.ZstdError:
        return b"".join(rows)[:DICTIONARY_BYTES]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to a new folder ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text is
    empty and leaves the end id alone. Rows without an id come first; rows that repeat
    an id are all written, in order of their texts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    trained = train_dictionary(docs, tokenizer, end_id)
    digest = hashlib.sha256(trained).hexdigest()
    spark = docs.sparkSession
    spark.createDataFrame([(digest, bytearray(trained))], "hash string, data binary").coalesce(
        1
    ).write.parquet(f"{path}/dictionary")
    width = int(id_type(tokenizer)[-1])

    def pack(batches):
        shared = _dictionary(trained)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        shard, block = TaskContext.get().partitionId(), 0
        names, counts, offsets, frames = [], [], [0], []

        def row():
            data = {
                "shard": [shard], "block": [block], "first_id": [names[0]], "last_id": [names[-1]],
                "dictionary": [digest], "width": [width], "tokens": [sum(counts)],
                "doc_ids": [names], "counts": [counts], "offsets": [offsets],
                "frames": [b"".join(frames)],
            }
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int64()]
            kinds += [pa.list_(pa.int64())] * 3 + [pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, k) for v, k in zip(data.values(), kinds)], names=list(data)
            )

        for doc_ids, documents in _encoded(batches, tokenizer, end_id):
            for doc_id, ids in zip(doc_ids, documents):
                frame = compressor.compress(ids.tobytes())
                names.append(doc_id)
                counts.append(len(ids))
                offsets.append(offsets[-1] + len(frame))
                frames.append(frame)
                if offsets[-1] >= BLOCK_BYTES:
                    yield row()
                    block += 1
                    names, counts, offsets, frames = [], [], [0], []
        if names:
            yield row()

    (
        docs.repartitionByRange(shuffle_partitions(docs), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack, _BLOCKS)
        .write.option("compression", "uncompressed")
        .parquet(f"{path}/blocks")
    )


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """The documents of a token file set: ``doc_id, start, width, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian
    unsigned integers of ``width`` bytes. With ``doc_id``, only the blocks that can hold
    that document are read and only its own frames are decompressed.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    dictionaries = {
        r.hash: bytes(r.data) for r in spark.read.parquet(f"{path}/dictionary").collect()
    }
    per_block = blocks.select("shard", "block", "tokens")
    shards = per_block.groupBy("shard").agg(F.sum("tokens").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    base = shards.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    starts = per_block.join(base, "shard").select(
        "shard", "block",
        (F.col("base") + F.coalesce(F.sum("tokens").over(within), F.lit(0))).alias("start"),
    )
    if doc_id is not None:
        blocks = blocks.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))

    def unpack(batches):
        readers = {}
        for batch in batches:
            for row in batch.to_pylist():
                name = row["dictionary"]
                if name not in readers:
                    readers[name] = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionaries[name]))
                begins = np.cumsum([row["start"], *row["counts"]])
                chosen = [k for k, x in enumerate(row["doc_ids"]) if doc_id is None or x == doc_id]
                frames = memoryview(row["frames"])
                ids = [
                    readers[name].decompress(frames[row["offsets"][k] : row["offsets"][k + 1]])
                    for k in chosen
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["doc_ids"][k] for k in chosen], pa.int64()),
                        pa.array(begins[chosen], pa.int64()),
                        pa.array([row["width"]] * len(chosen), pa.int32()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "start", "width", "ids"],
                )

    return blocks.join(F.broadcast(starts) if doc_id is not None else starts, ["shard", "block"]).select(
        "start", "dictionary", "width", "doc_ids", "counts", "offsets", "frames"
    ).mapInArrow(unpack, "doc_id long, start long, width int, ids binary")


def token_checksums(documents: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of stored documents, the ids taken as 32-bit integers."""

    def digest(batches):
        for batch in batches:
            widths = batch.column("width").to_pylist()
            ids = [np.frombuffer(x, f"<u{w}") for x, w in zip(batch.column("ids").to_pylist(), widths)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("start"),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()),
                ],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return documents.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
