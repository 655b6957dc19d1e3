"""Token ids of whole texts, with repeated words encoded once per worker."""

from __future__ import annotations

import json
import os
from itertools import compress, repeat
from operator import not_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from guildledger.llm.storage import kept_in_worker

CACHED_PIECES = 500_000
# Text encoded at once: a word that is repeated in it is looked up once.
ENCODE_BYTES = 4 << 20
_MARKS = '.,;:!?*#$%&()"'


def byte_of_symbol() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others are numbered from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class _WordMerger:
    """Encodes many plain words at once, by the merges of a byte-level vocabulary file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        model = vocabulary["model"]
        special = {x["content"] for x in vocabulary["added_tokens"]}
        suffix, symbols = model["end_of_word_suffix"], byte_of_symbol()
        self.lower, self.end = bool(suffix), "\0" if suffix else ""
        self.bound = np.zeros(max(model["vocab"].values()) + 1, bool)
        ranks = {}
        for token, rank in model["vocab"].items():
            if token in special:
                continue
            closes = bool(suffix) and token.endswith(suffix)
            body = bytes(symbols[x] for x in (token[: -len(suffix)] if closes else token))
            ranks[body + b"\0" * closes] = rank
            self.bound[rank] = closes if suffix else body[:1] == b" "
        pattern = r"[^\x00]*\x00" if suffix else r" \p{L}+"
        self.encoding = tiktoken.Encoding(
            "words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @staticmethod
    def takes(word: str) -> bool:
        """Whether a word has Latin letters only, each of which has a single lower-case letter."""
        return word.isalpha() and (word.isascii() or (max(word) <= "ſ" and "İ" not in word))

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that follow a space, and the number of ids of each."""
        if self.lower:
            ids = self.encoding.encode_to_numpy("\0".join(words).lower() + "\0")
            return ids, np.diff(np.flatnonzero(self.bound[ids]), prepend=-1)
        ids = self.encoding.encode_to_numpy(" " + " ".join(words))
        return ids, np.diff(np.flatnonzero(self.bound[ids]), append=len(ids))


class _Pieces:
    """Ids of the pieces met so far, each encoded with ``prefix`` before it."""

    def __init__(self, tokenizer, merger: _WordMerger, prefix: str, tails: _Pieces | None = None):
        self.tokenizer, self.merger, self.prefix, self.tails = tokenizer, merger, prefix, tails
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.tokens = np.zeros(1 << 16, np.uint32)
        self.starts, self.sizes = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.uneven = np.zeros(1 << 16, bool)
        self.used = 0

    def _add(self, pieces: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        n = len(self.place)
        while len(self.starts) < n + len(pieces):
            for name in ("starts", "sizes", "uneven"):
                old = getattr(self, name)
                setattr(self, name, np.concatenate([old, np.zeros_like(old)]))
        while len(self.tokens) < self.used + len(ids):
            self.tokens = np.concatenate([self.tokens, np.zeros_like(self.tokens)])
        self.tokens[self.used : self.used + len(ids)] = ids
        self.sizes[n : n + len(pieces)] = sizes
        self.starts[n : n + len(pieces)] = self.used + np.cumsum(sizes) - sizes
        self.used += len(ids)
        self.place.update(zip(pieces, range(n, n + len(pieces))))

    def gather(self, place: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The ids kept at ``place``, in a row, ``sizes`` of each."""
        source = np.repeat(self.starts[place] - (np.cumsum(sizes) - sizes), sizes)
        source += np.arange(len(source))
        return self.tokens[source]

    def _learn(self, pieces: list[str]) -> None:
        plain, marked, other = [], [], []
        if self.prefix:
            # Most new pieces are plain ASCII words, told apart without a look at their marks.
            simple = [x.isascii() and x.isalpha() for x in pieces]
            plain = list(compress(pieces, simple))
            for piece in compress(pieces, map(not_, simple)):
                word = piece.rstrip(_MARKS)
                if not self.merger.takes(word):
                    other.append(piece)
                elif len(word) == len(piece):
                    plain.append(piece)
                else:
                    marked.append((piece, word, piece[len(word) :]))
        else:
            other = pieces
        listed = set(plain)
        plain += dict.fromkeys(w for _, w, _ in marked if w not in self.place and w not in listed)
        if plain:
            self._add(plain, *self.merger.encode(plain))
        if marked:
            words = np.fromiter((self.place[w] for _, w, _ in marked), np.int64, len(marked))
            tails = self.tails.find([t for _, _, t in marked])
            first, last = self.sizes[words], self.tails.sizes[tails]
            ids = np.zeros(first.sum() + last.sum(), np.uint32)
            of_word = np.repeat(np.tile([True, False], len(marked)), np.stack([first, last], 1).ravel())
            ids[of_word] = self.gather(words, first)
            ids[~of_word] = self.tails.gather(tails, last)
            self._add([p for p, _, _ in marked], ids, first + last)
        if other:
            found = self.tokenizer.encode_batch_fast(
                [self.prefix + x for x in other], add_special_tokens=False
            )
            ids = [np.array(x.ids, np.uint32) for x in found]
            n = len(self.place)
            self._add(other, np.concatenate(ids), np.array([len(x) for x in ids]))
            self.uneven[n : n + len(other)] = [
                not x or x[0].isspace() or x[-1].isspace() for x in other
            ]

    def find(self, pieces: list[str]) -> np.ndarray:
        """Where each piece is kept."""
        found = np.fromiter(map(self.place.get, pieces, repeat(-1)), np.int64, len(pieces))
        new = np.flatnonzero(found < 0).tolist()
        if new:
            missing = [pieces[k] for k in new]
            self._learn(list(dict.fromkeys(missing)))
            found[new] = np.fromiter(map(self.place.__getitem__, missing), np.int64, len(new))
        return found


class TextEncoder:
    """Encodes texts as ``tokenizers`` does without special tokens.

    ``path`` names a byte-level BPE vocabulary, with or without word ends. Both kinds
    start a new token at a single space between two words. So a text's ids are those of
    its space-separated pieces in a row, and each distinct piece is encoded once. Plain
    words go through a faster merger of the same vocabulary, all else through
    ``tokenizers``. Texts with other white space beside a space are encoded whole.
    A special token's string inside a text becomes that token's id, as it does there.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        merger = _WordMerger(path)
        self.opening = _Pieces(self.tokenizer, merger, "")
        self.inner = _Pieces(self.tokenizer, merger, " ", self.opening)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and the number of ids of each text; null is empty."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for pieces in (self.inner, self.opening):
            if len(pieces.place) > CACHED_PIECES:
                pieces.clear()
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        split = pc.split_pattern(texts, " ")
        counts = pc.list_value_length(split).to_numpy().astype(np.int64)
        first = np.cumsum(counts) - counts
        coded = split.flatten().dictionary_encode()
        code = coded.indices.to_numpy()
        distinct = coded.dictionary.to_pylist()
        start = self.opening.find([distinct[k] for k in code[first].tolist()])
        place = self.inner.find(distinct)[code]

        uneven, sizes = self.inner.uneven[place], self.inner.sizes[place]
        uneven[first], sizes[first] = self.opening.uneven[start], 0
        whole = np.logical_or.reduceat(uneven, first) & (counts > 1)
        sizes[np.repeat(whole, counts)] = 0
        head = np.where(whole, 0, self.opening.sizes[start])
        rest = np.add.reduceat(sizes, first)
        lengths = head + rest
        ids = np.zeros(lengths.sum(), np.uint32)
        opens = np.repeat(
            np.tile([True, False], len(lengths)), np.stack([head, rest], 1).ravel()
        )
        ids[opens] = self.opening.gather(start, head)
        ids[~opens] = self.inner.gather(place, sizes)
        if not whole.any():
            return ids, lengths
        parts = np.split(ids, np.cumsum(lengths)[:-1])
        for i in np.flatnonzero(whole).tolist():
            own = self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids
            parts[i], lengths[i] = np.array(own, np.uint32), len(own)
        return np.concatenate(parts), lengths


def text_encoder(path: str) -> TextEncoder:
    """One encoder per vocabulary file and Python worker."""
    return kept_in_worker(("text encoder", path), lambda: TextEncoder(path))


def id_type(path: str) -> str:
    """The smallest unsigned little-endian numpy type that holds every id of a vocabulary."""
    return "<u2" if text_encoder(path).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
