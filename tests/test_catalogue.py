"""Catalogue elements with repeated keys and values of other types. All elements are made up for the test."""

import json
import tempfile
from pathlib import Path

from guildledger.operators.entitlements import catalogue_traits


def test_repeated_keys_and_unreadable_values(spark):
    items = [
        '{"tokenId":"0.0.1","serial_number":5,"race":"Elf","race":"Orc","isZombieSpirit":true}',
        '{"tokenId":7,"serial_number":"5","race":["Elf"],"isZombieSpirit":3000000000}',
        '{"tokenid":"0.0.1","race":null}',
    ]
    rows = catalogue_traits(spark.createDataFrame(list(enumerate(items, 1)), "seq long, metadata string")).orderBy("pos").collect()
    assert [tuple(r) for r in rows] == [
        (1, "0.0.1", 5, "Orc", 1, []), (2, None, None, None, None, ["race", "isZombieSpirit"]), (3, None, None, None, 0, []),
    ]
