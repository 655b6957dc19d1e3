"""Hard negatives against a plain search over all pairs. The vectors are made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from guildledger.llm import hard_negatives
from guildledger.llm.storage import share_library

SCHEMA = "vec_id long, label int, embedding array<double>, rank string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (0, 5, 40), (33, 70, 65), (130, 67, 100), (64, 64, 64)])
def test_multiplication_is_exact(shape):
    random = np.random.default_rng(3)
    a = random.integers(-(1 << 20), 1 << 20, (shape[0], shape[2]))
    b = random.integers(-(1 << 20), 1 << 20, (shape[1], shape[2]))
    assert (hard_negatives.multiply(a, b) == a @ b.T).all()


def plain_search(rows, is_anchor, positives=5, negatives=3):
    usable = {
        i: (label, [math.floor(256 * x) for x in v])
        for i, label, v, _ in rows
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)
    }
    found = set()
    for anchor, (label, v) in usable.items():
        if not is_anchor(anchor):
            continue
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, (_, w) in usable.items() if i != anchor)
        same = [(i, -s) for s, i in ranked if usable[i][0] == label][:positives]
        other = [(i, -s) for s, i in ranked if usable[i][0] != label]
        for positive, p in same:
            inside = [(i, s) for i, s in other if 50 * p <= 100 * s <= 95 * p][:negatives]
            found |= {(anchor, positive, rank, i, p, s) for rank, (i, s) in enumerate(inside, 1)}
    return found


def test_matches_a_plain_search(spark, monkeypatch):
    share_library(spark)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 8)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 40)
    random = np.random.default_rng(4)
    centres = random.normal(size=(6, 20)) * 0.3 + 0.2
    rows = [(i, int(i % 3 if i % 2 else 7), (centres[i % 6] + random.normal(size=20) * 0.1).tolist(), "x") for i in range(240)]
    rows += [(240 + i, 2, rows[0][2], None) for i in range(6)]  # ties
    rows += [(260, None, rows[0][2], ""), (261, 1, None, ""), (262, 1, [None] * 20, ""), (263, 1, [math.inf] * 20, "")]
    rows += [(264, 1, [0.0] * 20, ""), (265, 1, [0.5] * 7, ""), (None, 1, [0.5] * 20, ""), (270, 99, [0.4] * 20, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine_hard_negatives(table.union(table.limit(5)), F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == plain_search(rows, lambda i: i % 10 == 0)
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
