"""Word and word-sequence hashes of whole Arrow text columns, computed with numpy.

A word is a maximal run of characters other than space and the ASCII control
spaces (tab to carriage return). Hashes are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240601)).integers(
    1, 2**63, 256, dtype=np.uint64
)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; different seeds give independent orders of the same values."""
    x = values ^ np.uint64(seed * 0xD1342543DE82EF95 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes of text each; a longer text is a slice alone."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts (with the end last); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def runs(member: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run never crosses a text's bounds."""
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins = member.copy()
    begins[1:] &= ~member[:-1]
    begins[first] = member[first]
    ends = member.copy()
    ends[:-1] &= ~member[1:]
    ends[first[1:] - 1] = member[first[1:] - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    place = np.arange(before[-1] + lengths[-1]) - np.repeat(before, lengths)
    powers = np.full(lengths.max(), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = _BYTE_VALUES[data[np.repeat(starts, lengths) + place]] * powers[place]
    return mix(np.add.reduceat(values, before))


@dataclass
class Words:
    """The words of a column of texts: their hashes, and each text's first word (with the end last)."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def document(self) -> np.ndarray:
        """The row that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def sequences(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the ``n`` words from each word on, and whether all of them lie in its text."""
        total = len(self.hashes)
        room = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(total) >= n
        found = np.zeros(total, np.uint64)
        if total >= n:
            joined = np.zeros(total - n + 1, np.uint64)
            for k in range(n):
                joined = joined * _BASE + self.hashes[k : total - n + 1 + k]
            found[: total - n + 1] = mix(joined)
        return found, room


def hash_words(texts: pa.Array) -> Words:
    """Hash every word of every text."""
    data, bounds = text_bytes(texts)
    starts, ends = runs(~_IS_SPACE[data], bounds)
    return Words(hash_runs(data, starts, ends), np.searchsorted(starts, bounds))
