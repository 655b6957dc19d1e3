"""Benchmark questions inside documents, also with other numbers, names or units.

Texts are compared as templates: numbers, names and units become typed placeholders.
Windows of ``WINDOW`` words of every benchmark item are looked up in every document, as templates and
as they stand, so an exact copy is found even if it is little more than numbers and names.
A document leaks an item if the words that they share in the same order are at least ``SHARE`` of
it, and every value of the item is replaced by one and the same value throughout. Words may be
added or missing in between. ``QUOTED`` words without a change are a leak however long the item is.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildledger.llm.text_hashing import Words, hash_runs, runs, text_bytes, text_chunks

WINDOW = 8
CONTENT = 4
SHARE = 0.4
QUOTED = 50
BLOCK_CHARS = 4_000_000
FILTER_BITS = 22
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
    "mg g kg t oz lb lbs gram grams kilogram kilograms pound pounds ton tons ounce ounces "
    "ml l liter liters litre litres gallon gallons cup cups s sec min h hr hour hours minute minutes "
    "second seconds day days week weeks month months year years dollar dollars cent cents euro euros "
    "percent degree degrees"
).split()

_DIGIT, _UPPER, _WORD, _STOP = (np.zeros(256, bool) for _ in range(4))
_DIGIT[48:58] = True
_UPPER[65:91] = True
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_STOP[[ord(c) for c in ".!?:\n"]] = True
_NUMBER, _NAME, _UNIT = np.array([11, 13, 17], np.uint64)


@dataclass
class Template:
    """Template words of texts; ``values`` keeps what each placeholder stands for, 0 elsewhere."""

    words: Words
    values: np.ndarray

    @property
    def original(self) -> np.ndarray:
        """Hashes of the words as they stand in the texts, in lower case."""
        return np.where(self.values != 0, self.values, self.words.hashes)


def _unit_hashes() -> np.ndarray:
    data, bounds = text_bytes(pa.array(UNITS))
    return np.sort(hash_runs(data, bounds[:-1], bounds[1:]))


_UNIT_HASHES = _unit_hashes()


def templates(texts: pa.Array) -> Template:
    """Texts as template words.

    Words are runs of letters and digits, compared in lower case; marks between them are ignored.
    A name is a capitalised word inside a sentence, a unit a known one after a number.
    """
    data, bounds = text_bytes(texts)
    n = len(data)
    digit = _DIGIT[data]
    member = _WORD[data]
    if n > 2:
        point = (data[1:-1] == ord(".")) | (data[1:-1] == ord(","))
        member[1:-1] |= point & digit[:-2] & digit[2:]
    starts, ends = runs(member, bounds)
    accented = np.zeros(n, bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    lower = data + np.where(_UPPER[data] | accented, 32, 0).astype(np.uint8)
    hashes = hash_runs(lower, starts, ends)
    words = Words(hashes, np.searchsorted(starts, bounds))
    if not len(starts):
        return Template(words, hashes)
    number = digit[starts]
    accent = np.append(accented, False)[starts + 1]
    second = np.minimum(starts + 1 + accent, n - 1)
    capital = (_UPPER[data[starts]] | accent) & (ends - starts > 1 + accent) & ~_UPPER[data[second]]
    stops = np.concatenate([[0], np.cumsum(_STOP[data])])
    inside = np.zeros(len(starts), bool)
    inside[1:] = stops[starts[1:]] == stops[ends[:-1]]
    inside[words.bounds[:-1][words.bounds[:-1] < len(starts)]] = False
    after_number = np.zeros(len(starts), bool)
    after_number[1:] = number[:-1] & inside[1:]
    unit = after_number & np.isin(hashes, _UNIT_HASHES)
    kinds = np.select([number, unit, capital & inside], [_NUMBER, _UNIT, _NAME], np.uint64(0))
    filled = kinds > 0
    return Template(
        Words(np.where(filled, kinds, hashes), words.bounds), np.where(filled, hashes, np.uint64(0))
    )


@dataclass
class BenchmarkBlock:
    """Some benchmark items, ready to be looked up."""

    items: list
    template: Template
    windows: dict[int, tuple[np.ndarray, np.ndarray]]


def _windows(template: Template, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all windows as they stand, then of those with placeholders as templates.

    A template needs enough words besides placeholders to tell anything.
    """
    hashes, whole = template.words.sequences(length)
    exact, _ = Words(template.original, template.words.bounds).sequences(length)
    content = np.concatenate([[0], np.cumsum(template.values == 0)])
    end = np.minimum(np.arange(len(hashes)) + length, len(hashes))
    kept = content[end] - content[: len(hashes)]
    every = np.flatnonzero(whole)
    place = np.flatnonzero(whole & (kept >= min(CONTENT, length)) & (kept < length))
    return np.concatenate([every, place]), np.concatenate([exact[every], hashes[place]])


def _prepare(rows: list) -> BenchmarkBlock:
    template = templates(pa.array([r.text for r in rows], pa.string()))
    sizes = np.diff(template.words.bounds)
    windows = {}
    for length in sorted({min(WINDOW, int(n)) for n in sizes if n}):
        place, hashes = _windows(template, length)
        own = np.minimum(sizes[template.words.document[place]], WINDOW) == length
        order = np.argsort(hashes[own], kind="stable")
        windows[length] = hashes[own][order], place[own][order]
    return BenchmarkBlock([r.item_id for r in rows], template, windows)


def benchmark_blocks(benchmark: DataFrame) -> list[BenchmarkBlock]:
    """All items (``item_id, text``) in blocks of about ``BLOCK_CHARS`` characters each.

    A block is small enough to send to every task, so a benchmark of any size is
    looked up whole, a block at a time. Items that are null or have no words match nothing.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_CHARS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return [_prepare(items.where(block == i).collect()) for i in range(blocks)]


def _in_order(item: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most word pairs of an item and a text that stand in the same order in both."""
    order = np.lexsort((-item, text))
    places = item[order].tolist()
    lowest: list[int] = []
    last: list[int] = []
    before = []
    for k, place in enumerate(places):
        n = bisect_left(lowest, place)
        before.append(last[n - 1] if n else -1)
        lowest[n:n + 1], last[n:n + 1] = [place], [k]
    chain, k = [], last[-1]
    while k >= 0:
        chain.append(k)
        k = before[k]
    chosen = order[chain[::-1]]
    return item[chosen], text[chosen]


def _consistent(item: np.ndarray, text: np.ndarray, known: Template, found: Template) -> tuple[int, int]:
    """How many of these word pairs agree on what each value is replaced by, and the values replaced.

    Pairs on one alignment count together or not at all, the longest alignment first. Where the alignment
    changes, a value may have become longer or shorter, so values there are not compared.
    """
    value = known.values[item] != 0
    old, now = known.original[item], found.original[text]
    shift = text - item
    loose = np.zeros(len(item), bool)
    for cut in np.flatnonzero(np.diff(shift)) + 1:
        for step, k in ((-1, cut - 1), (1, cut)):
            while 0 <= k < len(item) and value[k] and not loose[k]:
                loose[k] = True
                k += step
    shifts, part, counts = np.unique(shift, return_inverse=True, return_counts=True)
    meaning: dict[int, int] = {}
    total = 0
    changed = set()
    for k in np.argsort(-counts, kind="stable"):
        own = part == k
        pairs = set(zip(old[own & value & ~loose].tolist(), now[own & value & ~loose].tolist()))
        if len(pairs) > len({x for x, _ in pairs}) or any(meaning.get(x, y) != y for x, y in pairs):
            continue
        meaning.update(pairs)
        total += int(counts[k])
        changed |= set(old[own & loose & (old != now)].tolist())
    return total, len({x for x, y in meaning.items() if x != y} | (changed - set(meaning)))


def _shared(parts: list[tuple[np.ndarray, np.ndarray]], known: Template, found: Template) -> tuple[int, int, bool]:
    """Words of an item that a text has in the same order, values replaced, and whether it quotes many unchanged.

    ``parts`` has the places of equal words in the item and the text, for each alignment. A text may repeat
    the item, so each alignment and each row of alignments that moves on in the item is also looked at alone.
    """
    best, quoted = (0, 0), False
    for item, text in parts:
        best = max(best, _consistent(item, text, known, found))
        if len(item) >= QUOTED:
            same = known.original[item] == found.original[text]
            run = np.cumsum(~same | (np.diff(item, prepend=item[0] - 1) != 1))
            quoted |= bool(np.bincount(run[same], minlength=1).max() >= QUOTED)
    if len(parts) > 1 and best[0] < len(np.unique(np.concatenate([x for x, _ in parts]))):
        pieces = []
        for item, text in parts:
            cuts = np.flatnonzero(np.diff(item) != 1) + 1
            pieces += zip(np.split(item, cuts), np.split(text, cuts))
        pieces.sort(key=lambda x: (x[1][0], x[0][0]))
        back = [k for k in range(1, len(pieces)) if pieces[k][0][0] < pieces[k - 1][0][0]]
        rows = [pieces[a:b] for a, b in zip([0, *back], [*back, len(pieces)])]
        for some in [pieces, *(rows if back else [])]:
            if len(some) > 1:
                item, text = (np.concatenate(x) for x in zip(*some))
                best = max(best, _consistent(*_in_order(item, text), known, found))
    return *best, quoted


def _leaks(texts: pa.Array, block: BenchmarkBlock) -> list[tuple[int, int, float, int]]:
    """``row, item number, share covered, values replaced`` of each leaked item."""
    found = templates(texts)
    hits = []
    for length, (known, place) in block.windows.items():
        at, hashes = _windows(found, length)
        may = np.zeros(1 << FILTER_BITS, bool)
        may[known >> np.uint64(64 - FILTER_BITS)] = True
        likely = may[hashes >> np.uint64(64 - FILTER_BITS)]
        at, hashes = at[likely], hashes[likely]
        low, high = np.searchsorted(known, hashes), np.searchsorted(known, hashes, "right")
        times = high - low
        if times.any():
            which = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())
            hits.append((np.repeat(at, times), place[which], np.full(times.sum(), length)))
    if not hits:
        return []
    at, place, length = (np.concatenate(x) for x in zip(*hits))
    item = block.template.words.document[place]
    row = found.words.document[at]
    order = np.lexsort((at, at - place, item, row))
    at, place, length, item, row = (x[order] for x in (at, place, length, item, row))
    other = (np.diff(row, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0)
    new = np.flatnonzero(other | (np.diff(at - place, prepend=at[0] - place[0] - 1) != 0))
    sizes = np.diff(block.template.words.bounds)
    alignments: dict[tuple[int, int], list[tuple[np.ndarray, np.ndarray]]] = {}
    for a, b in zip(new, np.append(new[1:], len(at))):
        covered = np.unique((np.arange(length[a]) + place[a:b, None]).ravel())
        alignments.setdefault((int(row[a]), int(item[a])), []).append((covered, covered + (at[a] - place[a])))
    leaks = []
    for (r, i), parts in alignments.items():
        if sum(len(p) for p, _ in parts) < min(SHARE * sizes[i], QUOTED):
            continue
        n, replaced, quoted = _shared(parts, block.template, found)
        if n >= SHARE * sizes[i] or quoted:
            leaks.append((r, i, n / sizes[i], replaced))
    return leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains: ``doc_id, item_id, share, n_replaced``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored. ``share`` is the part of the item covered, ``n_replaced`` counts values that differ.
    Null and empty texts contain nothing. Repeated rows are reported once each.
    """
    found = None
    for block in benchmark_blocks(benchmark):

        def search(batches, block=block):
            for batch in batches:
                for part in text_chunks(batch, "text"):
                    leaks = _leaks(part.column("text"), block)
                    ids = part.column("doc_id").to_pylist()
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([ids[r] for r, _, _, _ in leaks], pa.int64()),
                            pa.array([block.items[i] for _, i, _, _ in leaks], pa.int64()),
                            pa.array([s for _, _, s, _ in leaks], pa.float64()),
                            pa.array([n for _, _, _, n in leaks], pa.int64()),
                        ],
                        names=["doc_id", "item_id", "share", "n_replaced"],
                    )

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            search, "doc_id long, item_id long, share double, n_replaced long"
        )
        found = part if found is None else found.union(part)
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    for block in benchmark_blocks(benchmark):

        def clean(batches, block=block):
            for batch in batches:
                for part in text_chunks(batch, "text"):
                    keep = np.ones(part.num_rows, bool)
                    keep[[row for row, _, _, _ in _leaks(part.column("text"), block)]] = False
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
