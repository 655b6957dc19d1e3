"""Personal data against plain patterns. All addresses and numbers are made up for the test."""

import random
import re
import time

from guildledger.llm import personal_data

PARTS = [
    "a.b+c@mail-x.example.com", "x@y", "@", "me@a.b.", "10.0.0.255", "1.2.3.256", "010.1.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
    "+49 (30) 123-4567", "+1 2", "+", "5500005555555559", "  ", " ", "é🙂", "\n", ",", "0171 1234567", "tel ", "12", "-", ".", "word",
]


def luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(k, *m.span()) for k, (pattern, good) in kinds.items() for m in re.finditer(pattern, text) if good(m)]


def test_exact_kinds_match_plain_patterns(spark):
    draw = random.Random(8)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randrange(1, 25))) for _ in range(1500)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(docs).collect():
        exact = [tuple(s) for s in row.personal if s.kind != "number"]
        assert exact == plain_spans(row.text or ""), row.text
        assert all(re.fullmatch(r"[(0-9][ ().0-9-]*[0-9]", row.text[s.start : s.end]) for s in row.personal if s.kind == "number")


def test_redaction_leaves_no_exact_match(spark):
    text = "mail a@b.example or 4111 1111 1111 1111, from 10.1.2.3 to +49 30 1234567 end"
    docs = spark.createDataFrame([(1, text, 0), (2, None, 5), (3, "", 0)], "doc_id long, text string, n_chars int")
    got = {r.doc_id: (r.text, r.n_chars) for r in personal_data.redact(docs).collect()}
    clean = "mail <EMAIL> or <CARD>, from <IP> to <PHONE> end"
    assert got == {1: (clean, len(clean)), 2: (None, 5), 3: ("", 0)}


def test_a_text_full_of_addresses_takes_seconds(spark):
    line = "10.0.0.1 asked a@b.example for 555-123-4567\n"
    docs = spark.createDataFrame([(1, line * 40_000)], "doc_id long, text string")
    began = time.monotonic()
    assert personal_data.redact(docs).first().text.startswith("<IP> asked <EMAIL> for ")
    row = personal_data.find_personal_data(docs).selectExpr("size(personal) n", "element_at(personal, 80000) s").first()
    assert row.n >= 80_000 and (row.s.start, row.s.end) == (len(line) * 39_999, len(line) * 39_999 + 8)
    assert time.monotonic() - began < 120
