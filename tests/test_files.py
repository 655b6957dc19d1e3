"""Round trips of the file formats, with the awkward values they must survive."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import types as T

from guildledger.operators.entitlements import catalogue_traits, parse_traits
from guildledger.plans import chat

SCHEMA = T.StructType(
    [
        T.StructField("token_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("amount", T.StringType()),
        T.StructField("market_name", T.StringType()),
    ]
)


def _rows():
    return [
        ("0.0.1", 1, " 12.5 ", 'Say "hi" | bye'),
        ("0.0.1", 2, None, ""),
        ("0.0.1", 2, None, ""),
        ("0.0.2", 3, "Bulk Listing", None),
        ("0.0.2", 4, "7", "multi\nline"),
    ]


def test_catalogue_values_count_only_in_their_own_type(spark):
    # Made-up items with values of the wrong type.
    items = [
        ('{"tokenId": "0.0.1", "serial_number": 7, "race": "Gaian", "isZombieSpirit": true}', ("0.0.1", 7, "Gaian", 1, [])),
        ("{}", (None, None, "Mortal", 0, [])),
        ('{"tokenId": 5, "serial_number": "7", "race": null, "isZombieSpirit": null}', (None, None, None, None, [])),
        ('{"race": 3, "isZombieSpirit": "yes"}', (None, None, None, None, ["race", "isZombieSpirit"])),
        ('{"isZombieSpirit": 99999999999}', (None, None, "Mortal", None, ["isZombieSpirit"])),
    ]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(items)], "seq long, metadata string")
    got = catalogue_traits(df).orderBy("pos").collect()
    assert [tuple(r)[1:] for r in got] == [want for _, want in items]


def test_thread_replies_are_saved_once(spark, root):
    out = tempfile.mkdtemp(prefix="run-") + "/replies"
    chat.save_thread_replies(spark, root, out)
    saved = {name: spark.read.parquet(f"{out}/{name}") for name in ("prompts", "closures")}
    counts = {name: df.count() for name, df in saved.items()}
    chat.save_thread_replies(spark, root, out)
    assert {name: spark.read.parquet(f"{out}/{name}").count() for name in saved} == counts
    assert counts["prompts"] == chat.thread_reply_prompts(spark, root).count() > 0
    assert counts["closures"] == chat.close_threads(spark, root).count()
    assert saved["closures"].where("archived and locked").count() == counts["closures"]
