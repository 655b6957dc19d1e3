"""Rare and unknown languages. All texts are made up for the test."""

import random

from guildledger.llm import language
from guildledger.llm.storage import share_library

KNOWN = {
    "en": "the house and garden with that thing where people often walk through their small town every morning",
    "de": "das haus und der garten mit einem ding wo leute oft durch ihre kleine stadt gehen jeden morgen",
    "nl": "het huis en de tuin met een ding waar mensen vaak door hun kleine stad lopen elke ochtend",
}
UNKNOWN = "talo ja puutarha jossa ihmiset usein kulkevat pienen kaupunkinsa läpi joka aamu yhdessä ystäviensä kanssa"


def test_rare_languages_are_learned_and_unknown_ones_rejected(spark):
    share_library(spark)
    draw = random.Random(3)
    text = lambda words: " ".join(draw.choices(words.split(), k=25))
    rows = [(text(KNOWN[k]), k) for k, n in (("en", 10_000), ("de", 10_000), ("nl", 12)) for _ in range(n)]
    rare = range(len(rows), len(rows) + 20)
    rows += [(text(KNOWN["nl"]), None) for _ in rare]
    other = range(len(rows), len(rows) + 40)
    rows += [(text(UNKNOWN), None) for _ in range(20)]
    rows += [("".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=150)), None) for _ in range(20)]
    docs = spark.createDataFrame([(i, *r, None) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in language.identify_language(docs).drop("text").collect()}
    assert all(got[i].language == "nl" and got[i].accepted for i in rare)
    assert not any(got[i].accepted for i in other)
    assert all(got[i].accepted for i in range(rare.start))
