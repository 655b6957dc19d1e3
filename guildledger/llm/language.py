"""The language of documents, from their text, markup, address and host together.

Four kinds of evidence are combined by Bayes' rule: how likely the text's letter triples are in each
language, the language that the markup declares, the country suffix of the address, and how often
the host publishes in each language. A host's frequencies are smoothed towards those of its
domain, these towards its suffix, and these towards the whole corpus.

A text counts as one in no known language if its letters are likelier in any order than as
triples of the language found.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildledger.llm.storage import release_worker_memory, staged
from guildledger.llm.text_hashing import text_bytes

TRAINING_TEXTS = 1000
LEAST_LABELLED = 5
LEAST_PROBABILITY = 0.5
DECLARED_RIGHT = 0.9
SUFFIX_RIGHT = 0.7
SMOOTHING = 10.0
TEXT_WEIGHT = 60.0
CHUNK_BYTES = 1 << 20
TRIPLES = 1 << 16
PRIOR_TRIPLES = 200.0
# Country suffixes and the language most of their sites use.
SUFFIX_LANGUAGE = {
    "at": "de", "de": "de", "es": "es", "fr": "fr", "ie": "en", "mx": "es", "uk": "en", "us": "en",
    "it": "it", "nl": "nl", "pl": "pl", "pt": "pt", "br": "pt", "ru": "ru", "jp": "ja", "cn": "zh",
}


@dataclass
class TextModel:
    """How much likelier hashed letter triples are in each language, a column each, than in any order; as logarithms."""

    languages: list[str]
    table: np.ndarray


# Letters of ASCII count in lower case, its other marks as spaces.
_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[65:91] += 32
_PLAIN[[i for i in range(128) if not chr(i).isalpha()]] = 32


def _hashed(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    return (a * 40503 ^ b * 10007 ^ c * 257) & (TRIPLES - 1)


def _triples(data: np.ndarray) -> np.ndarray:
    """A 16-bit hash of every three bytes."""
    x = _PLAIN[data]
    return _hashed(x[:-2], x[1:-1], x[2:]) if len(x) > 2 else x[:0]


def _any_order(letters: np.ndarray) -> np.ndarray:
    """The probability of each hashed triple if letters with these counts follow each other at random."""
    used = np.unique(_PLAIN)
    share = (letters[used] + 0.5) / (letters[used] + 0.5).sum()
    found = np.full(TRIPLES, 0.01 / TRIPLES)
    pairs = np.outer(share, share).ravel()
    for first, p in zip(used, share):
        found += 0.99 * p * np.bincount(_hashed(first, used[:, None], used).ravel(), pairs, TRIPLES)
    return found


def _declared(col: Column) -> Column:
    """The main part of a language code in lower case, as ``en`` for ``en-GB``."""
    return F.lower(F.regexp_extract(F.coalesce(col, F.lit("")), r"^\s*([A-Za-z]{2,3})(?:[-_].*)?\s*$", 1))


def train_text_model(docs: DataFrame, text: str, declared: str) -> TextModel:
    """Letter triples of each declared language in about ``TRAINING_TEXTS`` different texts of it, chosen by hash.

    Every language with ``LEAST_LABELLED`` texts in the table is learned, however rare it is. Only the
    chosen texts are moved, and to many tasks.
    """
    labelled = docs.select(_declared(F.col(declared)).alias("language"), F.col(text).alias("text"))
    hashed = labelled.where("language <> '' and text <> ''").withColumn("hash", F.xxhash64("text"))
    sizes = staged(hashed.select("language", "hash").distinct().groupBy("language").agg(F.count(F.lit(1)).alias("n")), "labels")
    least = min(LEAST_LABELLED, sizes.agg(F.max("n")).first()[0] or 0)
    place = F.pmod("hash", F.lit(1 << 32)) / float(1 << 32)
    sample = (
        hashed.join(F.broadcast(sizes.where(F.col("n") >= least)), "language")
        .where(place * F.col("n") < TRAINING_TEXTS).dropDuplicates(["hash", "language"])
    )

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, content in zip(batch.column("language").to_pylist(), batch.column("text")):
                data, _ = text_bytes(pa.array([content.as_py()]))
                own = totals.setdefault(language, np.zeros(TRIPLES + 256, np.int64))
                own[:TRIPLES] += np.bincount(_triples(data), minlength=TRIPLES)
                own[TRIPLES:] += np.bincount(_PLAIN[data], minlength=256)
        seen = [np.flatnonzero(x) for x in totals.values()]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(list(totals), pa.string()),
                pa.array([x.astype(np.int32).tobytes() for x in seen], pa.binary()),
                pa.array([x[i].tobytes() for x, i in zip(totals.values(), seen)], pa.binary()),
            ],
            names=["language", "seen", "counts"],
        )

    totals: dict[str, np.ndarray] = {}
    for row in sample.select("language", "text").mapInArrow(count, "language string, seen binary, counts binary").collect():
        own = totals.setdefault(row.language, np.zeros(TRIPLES + 256, np.int64))
        own[np.frombuffer(row.seen, np.int32)] += np.frombuffer(row.counts, np.int64)
    languages = sorted(totals) or ["und"]
    counts = [totals.get(x, np.zeros(TRIPLES + 256, np.int64)) for x in languages]
    chance = _any_order(sum(x[TRIPLES:] for x in counts))
    table = np.empty((TRIPLES, len(languages)), np.float32)
    for i, x in enumerate(counts):
        table[:, i] = np.log((x[:TRIPLES] / chance + PRIOR_TRIPLES) / (x[:TRIPLES].sum() + PRIOR_TRIPLES))
    return TextModel(languages, table)


def _text_evidence(model: TextModel):
    """Log likelihood of texts in each language, 0 for letters in any order; null for a text without letters.

    Neighbouring triples tell much the same, so a long text counts as ``TEXT_WEIGHT`` triples at most.
    """

    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        release_worker_memory()
        found = []
        for text in texts:
            data = np.frombuffer((text or "").encode(), np.uint8)
            if not any(map(str.isalpha, text or "")):
                found.append(None)
                continue
            total, n = np.zeros(len(model.languages)), 0
            for start in range(0, len(data), CHUNK_BYTES):
                triples = _triples(data[start : start + CHUNK_BYTES + 2])
                total += model.table[triples].sum(axis=0, dtype=np.float64)
                n += len(triples)
            found.append((total / max(n, 1) * n / (1 + n / TEXT_WEIGHT)).tolist())
        return pd.Series(found)

    return evidence


def _log_of_match(model: TextModel, language: Column, right: float) -> Column:
    """Log probability of seeing ``language`` given each language; no evidence if it is not a known one."""
    known = F.array(*map(F.lit, model.languages))
    wrong = (1 - right) / max(len(model.languages) - 1, 1)
    return F.transform(
        known,
        lambda x: F.when(F.array_contains(known, language), F.when(x == language, np.log(right)).otherwise(np.log(wrong)))
        .otherwise(0.0),
    )


def _best(scores: Column) -> Column:
    return F.array_position(scores, F.array_max(scores)).cast("int")


def host_priors(evidence: DataFrame, model: TextModel) -> DataFrame:
    """``_host, _prior``: smoothed frequencies of languages for each host.

    ``evidence`` has the host and the number of the language that the text alone points to.
    """
    counted = [F.count_if(F.col("_first") == i + 1).cast("double").alias(f"n{i}") for i in range(len(model.languages))]
    hosts = staged(evidence.where("_first is not null").groupBy("_host").agg(*counted), "hosts")
    numbers = F.array(*[F.col(c) for c in hosts.columns[1:]])
    labels = F.split(F.coalesce("_host", F.lit("")), r"\.")
    hosts = hosts.select(
        "_host", numbers.alias("_n"),
        F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".").alias("_domain"),
        F.element_at(labels, -1).alias("_suffix"),
    )

    def totals(by: list[str]) -> DataFrame:
        sums = [F.sum(F.get("_n", F.lit(i))) for i in range(len(model.languages))]
        return hosts.groupBy(*by).agg(F.array(*sums).alias("_total"))

    def smoothed(own: Column, above: Column) -> Column:
        size = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(own, above, lambda n, p: (n + SMOOTHING * p) / (size + SMOOTHING))

    uniform = F.array(*[F.lit(1 / len(model.languages))] * len(model.languages))
    corpus = totals([]).select(smoothed(F.coalesce("_total", uniform), uniform).alias("_prior"))
    overall = corpus.first()[0]
    above = F.array(*[F.lit(x if x is not None else 1 / len(model.languages)) for x in overall])
    suffixes = totals(["_suffix"]).select("_suffix", smoothed(F.col("_total"), above).alias("_above"))
    domains = totals(["_domain", "_suffix"]).join(suffixes, "_suffix").select(
        "_domain", smoothed(F.col("_total"), F.col("_above")).alias("_above")
    )
    priors = hosts.join(domains, "_domain").select("_host", smoothed(F.col("_n"), F.col("_above")).alias("_prior"))
    return staged(priors, "host-priors")


def identify_language(
    docs: DataFrame, text: str = "text", declared: str = "lang", address: str = "source"
) -> DataFrame:
    """``docs`` with ``language``, its ``probability``, and ``accepted``.

    ``declared`` names the column with the markup's language, ``address`` the one with a URL or host.
    All columns are kept. A document is accepted if its text has letters, reads like its language rather than
    one that is not known, and the language has a probability of ``LEAST_PROBABILITY`` or more; a null or empty text is not. Missing or unknown evidence
    of one kind leaves the decision to the others. Repeated rows are decided alike.
    """
    model = train_text_model(docs, text, declared)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(address), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/:?#]*)", 1))
    scored = docs.withColumn("_host", host).withColumn("_text", _text_evidence(model)(F.col(text)))
    priors = host_priors(scored.select("_host", _best(F.col("_text")).alias("_first")), model)
    suffix = F.element_at(F.split("_host", r"\."), -1)
    countries = F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGE.items() for x in pair])
    country = F.coalesce(F.try_element_at(countries, suffix), F.lit(""))
    silent = F.array(*[F.lit(0.0)] * len(model.languages))
    parts = [
        F.coalesce(F.col("_text"), silent),
        _log_of_match(model, _declared(F.col(declared)), DECLARED_RIGHT),
        _log_of_match(model, country, SUFFIX_RIGHT),
        F.coalesce(F.transform("_prior", lambda p: F.log(p)), silent),
    ]
    score = parts[0]
    for part in parts[1:]:
        score = F.zip_with(score, part, lambda a, b: a + b)
    highest = F.array_max("_score")
    joined = scored.join(priors, "_host", "left").withColumn("_score", score)
    names = F.array(*map(F.lit, model.languages))
    total = F.aggregate("_score", F.lit(0.0), lambda a, x: a + F.exp(x - highest))
    return joined.select(
        *[F.col(c) for c in docs.columns if c not in ("language", "probability", "accepted")],
        F.element_at(names, _best(F.col("_score"))).alias("language"),
        (1 / total).alias("probability"),
        (F.col("_text").isNotNull() & (F.element_at("_text", _best(F.col("_score"))) >= 0) & (1 / total >= LEAST_PROBABILITY))
        .alias("accepted"),
    )
