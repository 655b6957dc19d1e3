"""Personal data in documents: exact patterns, and weaker candidates that labelers agree on.

Mail addresses, IP addresses, payment cards and international phone numbers are found by pattern
and check digits. Other groups of digits may be a local phone number, an identity number,
or nothing of the kind. Three labelers vote on each: its format, a list of known prefixes, and the words before
it. Expectation maximisation estimates how reliable each labeler is from how the votes
go together, and a classifier trained on the result decides for each candidate. Both
work on counts of vote and feature patterns, of which there are a few dozen at any size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
CONTEXT = 30
ROUNDS = 50
PRIOR = 0.5
LEAST_PROBABILITY = 0.5

_EMAIL = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,}+"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Short groups, an unbroken number, or 7 to 12 digits in groups of any length.
_GAP = r"(?:\)?[ .-]|\)|[ .-]\()"
_DIGITS = (
    r"(?<![0-9A-Za-z+=._-])(?:\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,6}){1,4}+|[0-9]{7,12}+"
    rf"|\(?[0-9]{{2}}(?:{_GAP}?[0-9]){{5,10}})(?![0-9A-Za-z_-])"
)
_MAY_HOLD = rf"[0-9]{_GAP}[0-9]|[0-9]{{7}}"
_LOCAL_FORMAT = r"^(?:\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?0[0-9]{1,4}(?:\)|\)?[ .-])[0-9 .-]{6,})$"
# Words that announce a phone or identity number in the languages of the corpus.
_BEFORE = r"(?i)\b(?:phone|tel|mobile|call|fax|cell|ssn|passport|telefon|handy|ausweis|téléphone|teléfono|móvil)\b"
# Toll-free and fictional area codes, and common first digits of national mobile numbers.
_PREFIXES = ("800", "888", "877", "866", "555", "06", "07", "015", "016", "017")
_SPANS = "array<struct<kind:string,start:long,end:long,value:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running_total(values: Column) -> Column:
    """Sums of all values up to each one, by doubling the reach of the sums in each step."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))

    def double(sums: Column, k: Column) -> Column:
        earlier = F.concat(F.array_repeat(F.lit(0).cast("long"), F.pow(F.lit(2), k).cast("int")), sums)
        return F.zip_with(sums, F.slice(earlier, 1, F.size(sums)), lambda a, b: a + b)

    return F.aggregate(steps, values, double)


def _pieces(text: Column, pattern: str) -> Column:
    """The text cut at each match: ``gap, match`` pairs, the last one without a match."""
    return F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")),
    )


def _located(pieces: Column, described: Callable[[Column, Column, Column], Column]) -> Column:
    """``described(piece, start, end)`` of each match, in code points, the end exclusive."""

    def each(found: Column) -> Column:
        sizes = F.transform(found, lambda p: (F.length(p["gap"]) + F.length(p["match"])).cast("long"))
        return F.zip_with(found, _running_total(sizes), lambda p, end: described(p, end - F.length(p["match"]), end))

    return _let(F.filter(pieces, lambda p: p["match"].isNotNull()), each)


def _found(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern with their places."""
    span = lambda p, start, end: F.struct(
        F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), p["match"].alias("value")
    )
    return _located(_pieces(text, pattern), span)


def _passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    places = F.sequence(F.lit(1), F.length(digits))

    def share(i: Column) -> Column:
        digit = F.substr(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.transform(places, share), F.lit(0), lambda a, x: a + x) % 10 == 0


def _is_ip(value: Column) -> Column:
    small = lambda x: F.length(F.regexp_replace(x, "^0+(?=.)", "")) <= 3
    low = lambda x: small(x) & (F.substr(x, F.greatest(F.length(x) - 2, F.lit(1)), F.lit(3)).cast("int") <= 255)
    return F.forall(F.split(value, r"\."), low)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


# Each exact kind: characters that a text with one must have, its pattern, and the check of a match.
_EXACT = {
    "email": ("@", _EMAIL, lambda v: F.lit(True)),
    "ip": (r"[0-9]\.[0-9]", _IP, _is_ip),
    "card": ("[0-9]", _CARD, lambda v: (F.length(_digits(v)) <= 19) & _passes_luhn(_digits(v))),
    "phone": (r"\+[0-9]", _PHONE, lambda v: F.length(_digits(v)).between(8, 15)),
}


def base_spans(text: Column) -> Column:
    """Mail addresses, IP addresses, cards and phones in this order, each by start."""
    none = F.expr(f"cast(array() as {_SPANS})")

    def spans(kind: str) -> Column:
        needed, pattern, passes = _EXACT[kind]
        return F.when(text.rlike(needed), F.filter(_found(text, kind, pattern), lambda s: passes(s["value"]))).otherwise(none)

    return F.concat(*map(spans, KINDS))


def _replacer(kind: str, written: Callable[[str, Column], Column]) -> Callable[[Column], Column]:
    needed, pattern, passes = _EXACT[kind]

    def new(p: Column) -> Column:
        kept = F.when(p["match"].isNull(), "").when(passes(p["match"]), written(kind, p["match"])).otherwise(p["match"])
        return F.concat(p["gap"], kept)

    return lambda t: F.when(t.rlike(needed), F.array_join(F.transform(_pieces(t, pattern), new), "")).otherwise(t)


def _without_exact(text: Column, written: Callable[[str, Column], Column]) -> Column:
    """``text`` with ``written(kind, value)`` in place of each exact match, one kind after the other."""
    for kind in KINDS:
        text = _let(text, _replacer(kind, written))
    return text


def _candidates(text: Column) -> Column:
    """Pieces of a text around groups of digits, with the labelers' votes and what the classifier sees."""

    def described(p: Column, earlier: Column) -> Column:
        value, size = p["match"], F.length(_digits(p["match"]))
        tail = F.concat(F.coalesce(F.right(earlier["gap"], F.lit(CONTEXT)), F.lit("")), F.coalesce(earlier["match"], F.lit("")))
        before = F.right(F.concat(tail, F.right(p["gap"], F.lit(CONTEXT))), F.lit(CONTEXT))
        lead = F.regexp_replace(value, r"^\(", "")
        known = F.lit(False)
        for prefix in _PREFIXES:
            known = known | lead.startswith(prefix)
        vote = lambda yes, no: F.when(yes, 1).when(no, 0).otherwise(-1)
        return F.struct(
            p["gap"].alias("gap"), value.alias("match"),
            vote(value.rlike(_LOCAL_FORMAT), ~size.between(7, 12)).alias("format"),
            vote(known, size < 7).alias("prefix"),
            vote(before.rlike(_BEFORE), before.rlike(r"[.,:;=]\s*$")).alias("context"),
            size.between(9, 11).alias("usual"), value.rlike("[-()]").alias("marked"),
        )

    nothing = F.array(F.lit(None).cast("struct<gap:string,match:string>"))
    shifted = lambda pieces: F.slice(F.concat(nothing, pieces), 1, F.size(pieces))
    return _let(_pieces(text, _DIGITS), lambda pieces: F.zip_with(pieces, shifted(pieces), described))


_VOTES = ("format", "prefix", "context")
_FEATURES = ("usual", "marked")


def estimate_reliability(patterns: dict[tuple[int, ...], float]) -> dict[tuple[int, ...], float]:
    """The probability that a vote pattern means personal data, by expectation maximisation.

    ``patterns`` counts candidates by their votes: 1 for yes, 0 for no, -1 for no opinion. Labelers
    are taken to err independently and to be right more often than not at the start.
    """
    labelers = range(len(next(iter(patterns), ())))
    prior, right = PRIOR, [(0.8, 0.8)] * len(labelers)
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        for votes in patterns:
            yes, no = prior, 1 - prior
            for (hit, pass_), vote in zip(right, votes):
                if vote >= 0:
                    yes *= hit if vote else 1 - hit
                    no *= 1 - pass_ if vote else pass_
            chance[votes] = yes / (yes + no)
        total = sum(patterns.values())
        prior = (1 + sum(n * chance[v] for v, n in patterns.items())) / (2 + total)
        right = []
        for i in labelers:
            given = {v: n for v, n in patterns.items() if v[i] >= 0}
            yes = sum(n * chance[v] for v, n in given.items())
            no = sum(n * (1 - chance[v]) for v, n in given.items())
            hit = (4 + sum(n * chance[v] for v, n in given.items() if v[i] == 1)) / (5 + yes)
            pass_ = (4 + sum(n * (1 - chance[v]) for v, n in given.items() if v[i] == 0)) / (5 + no)
            right.append((hit, pass_))
    return chance


def train_classifier(rows: list[tuple[list[float], float, float]]) -> list[float]:
    """Weights of a logistic classifier, the constant first, from ``features, probability, count``."""
    total = sum(n for _, _, n in rows) or 1.0
    weights = [0.0] * (1 + (len(rows[0][0]) if rows else 0))
    for _ in range(400):
        slope = [0.02 * w for w in weights]
        for features, wanted, n in rows:
            x = [1.0, *features]
            off = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - wanted
            for i, v in enumerate(x):
                slope[i] += off * v * n / total
        weights = [w - 1.5 * s for w, s in zip(weights, slope)]
    return weights


def _features(votes: dict, others: dict):
    """A yes and a no indicator for each vote, then the other features."""
    return [x for v in votes.values() for x in (v == 1, v == 0)] + list(others.values())


def _pattern(c: Column) -> Column:
    """A candidate's votes and features as one text."""
    return F.concat_ws("|", *[c[x].cast("int").cast("string") for x in (*_VOTES, *_FEATURES)])


def _masked(text: Column) -> Column:
    """``text`` with a mark in place of each character of an exact match, so that places stay."""
    return _without_exact(text, lambda kind, value: F.repeat(F.lit("\u0001"), F.length(value)))


def accepted_patterns(docs: DataFrame) -> list[str]:
    """The votes and features with which a group of digits counts as personal data, learned from all of them in ``docs``."""
    columns = (*_VOTES, *_FEATURES)
    numbered = docs.where(F.col("text").rlike(_MAY_HOLD)).select(F.explode(_candidates(_masked(F.col("text")))).alias("c"))
    counted = numbered.where("c.match is not null").groupBy(*[F.col(f"c.{x}").alias(x) for x in columns]).count().collect()
    patterns: dict[tuple[int, ...], float] = {}
    for row in counted:
        votes = tuple(row[v] for v in _VOTES)
        patterns[votes] = patterns.get(votes, 0.0) + row["count"]
    chance = estimate_reliability(patterns)
    weights = train_classifier(
        [
            ([float(x) for x in _features({v: r[v] for v in _VOTES}, {f: r[f] for f in _FEATURES})],
             chance[tuple(r[v] for v in _VOTES)], r["count"])
            for r in counted
        ]
    )
    limit = math.log(LEAST_PROBABILITY / (1 - LEAST_PROBABILITY))
    accepted = []
    for votes, others in product(product((1, 0, -1), repeat=len(_VOTES)), product((True, False), repeat=len(_FEATURES))):
        x = _features(dict(zip(_VOTES, votes)), dict(zip(_FEATURES, others)))
        if len(weights) > 1 and weights[0] + sum(w * v for w, v in zip(weights[1:], x)) > limit and 1 in votes:
            accepted.append("|".join(map(str, (*votes, *(int(o) for o in others)))))
    return accepted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal``, an array of ``kind, start, end``: exact kinds first, then ``number``.

    ``docs`` needs ``text``; all columns are kept. Spans count code points, the end is exclusive. A
    null or empty text has none. Repeated rows are treated alike. The classifier is trained on
    all candidates of the table, so what it accepts depends on the table.
    """
    accepted = accepted_patterns(docs)
    text = F.coalesce("text", F.lit(""))
    span = lambda kind, start, end: F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))
    spans = F.transform(base_spans(text), lambda s: span(s["kind"], s["start"], s["end"]))
    if accepted:
        place = lambda p, start, end: F.struct(span(F.lit("number"), start, end).alias("span"), _pattern(p).isin(accepted).alias("ok"))
        numbers = F.transform(F.filter(_located(_candidates(_masked(text)), place), lambda x: x["ok"]), lambda x: x["span"])
        spans = F.when(text.rlike(_MAY_HOLD), F.concat(spans, numbers)).otherwise(spans)
    return docs.withColumn("personal", spans)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, as ``<EMAIL>``.

    Where kinds overlap, the first one in the order of ``KINDS`` is replaced, then what is left of the others.
    ``n_chars``, if there is one, is counted anew. Everything else stays as it is.
    """
    accepted = accepted_patterns(docs)
    text = _without_exact(F.col("text"), lambda kind, value: F.lit(f"<{kind.upper()}>"))
    clean = docs.withColumn("text", text)
    if accepted:
        new = lambda p: F.when(p["match"].isNull(), "").when(_pattern(p).isin(accepted), "<NUMBER>").otherwise(p["match"])
        joined = F.array_join(F.transform(_candidates(F.col("text")), lambda p: F.concat(p["gap"], new(p))), "")
        clean = clean.withColumn("text", F.when(F.col("text").rlike(_MAY_HOLD), joined).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return clean.select(*docs.columns)
