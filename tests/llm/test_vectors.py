"""Near-duplicate vectors against all pairs. The vectors are made up for the test."""

import numpy as np

from guildledger.llm import vector_dedup
from guildledger.llm.storage import share_library


def test_links_match_all_pairs(spark):
    share_library(spark)
    random = np.random.default_rng(5)
    centres = random.normal(size=(60, 24))
    near = np.repeat(centres, 5, axis=0) + random.normal(size=(300, 24)) * 0.25
    rows = [(i, x.tolist()) for i, x in enumerate(near)]
    rows += [(400, rows[0][1]), (401, None), (402, [0.0] * 24), (403, [float("nan")] * 24), (404, [None, *[1.0] * 23]), (405, [1.0])]
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    x = np.vstack([near, near[:1]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    want = (x @ x.T >= 0.9).sum(axis=1) - 1
    links = np.array([got[i].n_links for i in [*range(300), 400]])
    assert (links <= want).all() and links.sum() >= 0.9 * want.sum()
    assert got[400].component_id == 0 and not got[400].kept
    assert all(got[i].n_links == 0 and got[i].kept for i in range(401, 406))
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_recall_with_a_common_direction_and_several_sizes(spark):
    share_library(spark)
    random = np.random.default_rng(6)
    rows, want = [], {}
    for size, pairs in ((64, 2000), (48, 300)):
        common = np.eye(size)[0]
        off = np.zeros((2, pairs, size))
        off[:, :, 1:] = random.normal(size=(2, pairs, size - 1))
        off /= np.linalg.norm(off, axis=2)[:, :, None]
        near = off[0] * 0.82 + (off[1] - (off[0] * off[1]).sum(axis=1)[:, None] * off[0]) * 0.57
        near /= np.linalg.norm(near, axis=1)[:, None]
        x = np.concatenate([common + off[0], common + near]) / np.sqrt(2)
        want[size] = range(len(rows), len(rows) + len(x)), (x @ x.T >= 0.9).sum() - len(x)
        rows += [(len(rows) + i, v.tolist()) for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    links = {r.vec_id: r.n_links for r in vector_dedup.near_duplicate_vectors(vectors).collect()}
    for ids, n in want.values():
        assert n > len(ids) / 2 and 0.9 * n <= sum(links[i] for i in ids) <= n
