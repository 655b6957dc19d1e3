"""Groups of near copies beyond one bucket, and pairs just above the threshold."""

import random

import numpy as np

from guildledger.llm.ngram_join import near_duplicates
from guildledger.llm.vector_dedup import near_duplicate_vectors


def _changed(words: list[str], place: int, word: str) -> str:
    return " ".join([*words[:place], word, *words[place + 1 :]])


def test_each_pair_of_a_large_group_counts_once(spark):
    # Made-up texts that differ in one word each, so all of them are at least 0.9 similar.
    draw = random.Random(3)
    base = [f"w{draw.randrange(10**6)}" for _ in range(220)]
    n = 1300
    texts = [(i, _changed(base, draw.randrange(220), f"own{i}")) for i in range(n)]
    rows = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.class_id for r in rows} == {0} and len(rows) == n
    assert max(r.n_links for r in rows) <= n - 1
    assert sum(r.n_links for r in rows) >= 0.99 * n * (n - 1)


def test_pairs_just_above_the_threshold_are_found(spark):
    # One changed word in the middle of 50 to 60 leaves a similarity between 0.80 and 0.84.
    draw = random.Random(4)
    texts = []
    for i in range(400):
        words = [f"w{draw.randrange(10**9)}" for _ in range(draw.randrange(50, 61))]
        texts += [(2 * i, " ".join(words)), (2 * i + 1, _changed(words, 25, "other"))]
    rows = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    found = [r for r in rows if r.n_links]
    assert all(r.n_links == 1 and r.class_id == r.doc_id // 2 * 2 for r in found)
    assert len(found) >= 0.97 * len(texts)


def test_links_of_a_large_group_of_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=32) + 0.35 * rng.normal(size=(1500, 32))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = np.zeros(len(vectors), int)
    for r in near_duplicate_vectors(frame).collect():
        got[r.vec_id] = r.n_links
    assert (got <= want).all() and got.sum() >= 0.9 * want.sum() > 0
