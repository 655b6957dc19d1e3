"""How the tokens of two tokenizers line up in the same text.

Both tokenizers cut a text into pieces of its bytes. Where both end a token at the same byte, a
group ends; within groups, tokens whose bytes overlap are linked. How many documents link a pair of
ids tells which token of the one vocabulary stands for which of the other.

Equal texts are aligned once and count as often as they occur. Texts are aligned in chunks that
share a list of the different pairs in them, so only short lists travel to be counted, not
all links of all texts.
"""

from __future__ import annotations

import hashlib
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildledger.llm.storage import kept_in_worker, staged
from guildledger.llm.text_hashing import text_chunks
from guildledger.llm.tokenization import byte_of_symbol

CHUNK_BYTES = 2 << 20
CACHED_WORDS = 400_000
# Between two words, both tokenizers start a new token at a single space.
_SPACE = re.compile(r"(?<=\S) (?=\S)")
_MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def _spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists of these sizes in a row, the list that each element belongs to and its place there."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How two rows of tokens line up that cover the same bytes, given the bytes of each token.

    Returns the ends that both share, and the places of the two tokens of each link. Between two
    neighbouring ends of either side lies one link.
    """
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    ends = np.union1d(ends_a, ends_b)
    return np.intersect1d(ends_a, ends_b, assume_unique=True), np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)


class _Tokens:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(x) for x in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of these tokens in a row."""
        token, place = _spread(self.sizes[ids])
        return self.data[self.starts[ids][token] + place]


class WordAligner:
    """Aligned tokens of the words met so far, each with the space before it."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        symbols = byte_of_symbol()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.tokens_a = _Tokens([bytes(symbols.get(x, 0) for x in name) for name in names])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.tokens_b = _Tokens(
            [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]
        )
        most = max(len(names), len(pieces))
        # Each id as text before each separator: another token, the other side, the next group.
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(most)]
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)
        self.exact = np.zeros(0, bool)
        self.links = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        found = [x.ids for x in self.a.encode_batch_fast([" " + x for x in words], add_special_tokens=False)], self.b.encode(words, num_threads=1)
        texts = [(" " + x).encode() for x in words]
        length = np.array([len(x) for x in texts], np.int64)
        n = [np.array([len(x) for x in side], np.int64) for side in found]
        ids = [np.fromiter(chain.from_iterable(side), np.int64, own.sum()) for side, own in zip(found, n)]
        word = [np.repeat(np.arange(len(words)), own) for own in n]
        exact = np.ones(len(words), bool)
        for i, w, tokens in zip(ids, word, (self.tokens_a, self.tokens_b)):
            exact &= np.bincount(w, tokens.sizes[i], len(words)).astype(np.int64) == length
        data = np.frombuffer(b"".join(x for x, good in zip(texts, exact.tolist()) if good), np.uint8)
        fits, owner = exact.copy(), np.repeat(np.flatnonzero(exact), length[exact])
        for i, w, tokens in zip(ids, word, (self.tokens_a, self.tokens_b)):
            exact[owner[tokens.spell(i[fits[w]]) != data]] = False
        use = [exact[w] for w in word]
        (a, b), (word_a, word_b) = [i[u] for i, u in zip(ids, use)], [w[u] for w, u in zip(word, use)]
        sizes_a, sizes_b = self.tokens_a.sizes[a], self.tokens_b.sizes[b]
        ends, first, second = align(sizes_a, sizes_b)
        group_a, group_b = np.searchsorted(ends, np.cumsum(sizes_a)), np.searchsorted(ends, np.cumsum(sizes_b))
        last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
        text = np.concatenate([a + last_a * self.most, b + last_b * 2 * self.most])
        order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
        written = list(map(self.written.__getitem__, text[order].tolist()))
        count = lambda x: np.bincount(x, minlength=len(words))
        stops = np.cumsum(count(word_a) + count(word_b)).tolist()
        self.groups += ["".join(written[i:j]) for i, j in zip([0, *stops], stops)]
        n_links = count(word_a[first])
        sizes = np.stack([n[0], n[1], count(word_a[np.flatnonzero(last_a)]), n_links], 1)
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.links) + np.cumsum(n_links) - n_links])
        self.links = np.concatenate([self.links, a[first] << 32 | b[second]])
        self.sizes, self.exact = np.concatenate([self.sizes, sizes]), np.concatenate([self.exact, exact])

    def find(self, words: list[str]) -> np.ndarray:
        """Where each word is kept."""
        found = list(map(self.place.get, words))
        if None in found:
            self._learn(list(dict.fromkeys(x for x, y in zip(words, found) if y is None)))
            found = list(map(self.place.__getitem__, words))
        return np.array(found, np.int64)


def word_aligner(path_a: str, path_b: str) -> WordAligner:
    """One aligner per pair of vocabularies and Python worker."""
    return kept_in_worker(("word aligner", path_a, path_b), lambda: WordAligner(path_a, path_b))


def _align_chunk(aligner: WordAligner, texts: list[str], copies: np.ndarray) -> dict:
    """Measures of each text, the words of all texts, and in how many documents each pair is linked."""
    if len(aligner.place) > CACHED_WORDS:
        aligner.clear()
    words = [_SPACE.split(x) for x in texts]
    counts = np.array([len(x) for x in words], np.int64)
    place = aligner.find(list(chain.from_iterable(words)))
    first = np.cumsum(counts) - counts
    used, word = np.unique(place, return_inverse=True)
    exact = np.logical_and.reduceat(aligner.exact[place], first)
    sizes = aligner.sizes[used]
    measures = np.add.reduceat(sizes[word], first) * exact[:, None]
    written = list(map(aligner.groups.__getitem__, place.tolist()))
    groups = [
        hashlib.sha256("".join(written[a:b])[:-1].encode()).hexdigest() if good else ""
        for a, b, good in zip(first.tolist(), (first + counts).tolist(), exact.tolist())
    ]
    which, at = _spread(sizes[:, 3])
    pairs, link = np.unique(aligner.links[aligner.starts[used][which] + at], return_inverse=True)
    begin = np.cumsum(sizes[:, 3]) - sizes[:, 3]
    row = np.repeat(np.arange(len(texts)), counts)
    once = np.unique((row * len(used) + word)[exact[row]])
    row, word_once = np.divmod(once, len(used))
    which, at = _spread(sizes[word_once, 3])
    once = np.unique(row[which] * max(len(pairs), 1) + link[begin[word_once[which]] + at])
    row, pair = np.divmod(once, max(len(pairs), 1))
    documents = np.bincount(pair, copies[row], len(pairs)).astype(np.int64)
    return {
        "measures": measures, "groups": groups, "pairs": pairs, "documents": documents, "words": word, "counts": counts,
        "link_sizes": sizes[:, 3], "links": link, "exact": exact,
    }


_CHUNK = (
    "chunk long, keys array<binary>, groups array<string>, measures binary, exact binary, counts binary, words binary, "
    "link_sizes binary, links binary, pairs array<long>, documents array<long>"
)
_TEXT = "_key binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def align_texts(texts: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Chunks of aligned texts. ``texts`` has different texts and the number of their ``copies``."""

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_chunks(batch, "text", CHUNK_BYTES):
                content = part.column("text").to_pylist()
                x = _align_chunk(word_aligner(path_a, path_b), content, part.column("copies").to_numpy())
                keys = [hashlib.sha256(t.encode()).digest() for t in content]
                packed = [x["measures"], x["exact"], x["counts"], x["words"].astype(np.uint32), x["link_sizes"].astype(np.uint32), x["links"].astype(np.uint32)]
                lists = [keys], [x["groups"]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number], pa.int64()), pa.array(lists[0], pa.list_(pa.binary())), pa.array(lists[1], pa.list_(pa.string())),
                        *[pa.array([np.ascontiguousarray(p).tobytes()], pa.binary()) for p in packed],
                        pa.array([x["pairs"]], pa.list_(pa.int64())), pa.array([x["documents"]], pa.list_(pa.int64())),
                    ],
                    names=[c.split()[0] for c in _CHUNK.split(", ")],
                )
                number += 1

    return texts.mapInArrow(run, _CHUNK)


def _measure_chunk(chunks: pa.Table, values: pa.Table) -> pa.Table:
    """The measures of a chunk's texts, given how many documents link each of its pairs."""
    chunk = chunks.to_pylist()[0]
    read = lambda name, kind: np.frombuffer(chunk[name], kind)
    order = np.argsort(values["place"].to_numpy())
    value = np.stack([values["best"].to_numpy()[order], values["documents"].to_numpy()[order]], 1)
    sizes, counts = read("link_sizes", np.uint32).astype(np.int64), read("counts", np.int64)
    running = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(value[read("links", np.uint32)], axis=0)])
    ends = np.cumsum(sizes)
    by_word = running[ends] - running[ends - sizes]
    sums = np.add.reduceat(by_word[read("words", np.uint32)], np.cumsum(counts) - counts) * read("exact", bool)[:, None]
    measures = read("measures", np.int64).reshape(-1, 4)
    return pa.table(
        {"_key": pa.array(chunk["keys"], pa.binary())}
        | {name: measures[:, i] for i, name in enumerate(_MEASURES)}
        | {"n_best": sums[:, 0], "count_sum": sums[:, 1], "groups_sha256": pa.array(chunk["groups"], pa.string())}
    )


def count_pairs(chunks: DataFrame) -> DataFrame:
    """``pair, documents, best``: documents that link a pair of ids, and 1 if no other pair of its first id has more.

    A pair is ``a * 2^32 + b``.
    """
    each = chunks.select(F.explode(F.arrays_zip("pairs", "documents")).alias("x")).select("x.pairs", "x.documents")
    counted = staged(each.groupBy(F.col("pairs").alias("pair")).agg(F.sum("documents").alias("documents")), "pair-counts")
    a = F.shiftright("pair", 32)
    highest = counted.groupBy(a.alias("a")).agg(F.max("documents").alias("most"))
    best = (F.col("documents") == F.col("most")).cast("long").alias("best")
    return counted.withColumn("a", a).join(highest, "a").select("pair", "documents", best)


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of both vocabularies line up in each document.

    ``path_a`` is a byte-level BPE file of ``tokenizers``, ``path_b`` a ``sentencepiece`` model that puts a space before a
    text; the first one gets that space too. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns per row ``doc_id, n_a, n_b, n_groups, n_links``, ``n_best`` (links that more documents
    have than any other link of their first id, ties included), ``count_sum`` (documents that have the link, summed over
    links) and ``groups_sha256``, the hash of all groups as ``a1,a2|b1;a3|b2,b3``.

    Strings of special tokens are ordinary text. Texts that are null or empty, or that a tokenizer changes, have no tokens: all
    numbers are 0 and the hash is empty. Repeated rows are returned as often as they occur.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    filled = F.coalesce(F.length("text") > 0, F.lit(False))
    distinct = docs.where(filled).groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    chunks = staged(align_texts(distinct, path_a, path_b), "aligned")
    asked = chunks.select("chunk", F.posexplode("pairs").alias("place", "pair"))
    known = asked.join(count_pairs(chunks), "pair").select(F.col("chunk").alias("_chunk"), "place", "documents", "best")
    measured = staged(
        chunks.drop("pairs", "documents").groupBy("chunk").cogroup(known.groupBy("_chunk")).applyInArrow(_measure_chunk, _TEXT),
        "measured",
    )
    key = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("_key")
    columns = [x.split()[0] for x in _TEXT.split(", ")][1:]
    found = docs.where(filled).select("doc_id", key).join(measured, "_key").select("doc_id", *columns)
    zeros = [F.lit(0).cast("long").alias(c) for c in columns[:-1]]
    return found.union(docs.where(~filled).select("doc_id", *zeros, F.lit("").alias("groups_sha256")))
