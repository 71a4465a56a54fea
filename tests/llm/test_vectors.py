"""Embedding links and groups against brute force."""

import numpy as np

from sheetmill.llm import vectors as near


def sample(seed, n=400, size=64):
    r = np.random.default_rng(seed)
    base = r.standard_normal((n, size))
    for i in range(n // 2, n):
        base[i] = base[r.integers(0, n // 2)] + r.standard_normal(size) * r.choice([0, .1, .18, .21, .3])
    return [(i, [float(np.float32(x)) for x in v], int(r.integers(0, 2))) for i, v in enumerate(base)]


def brute(rows, threshold):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    v = near.units(np.array([r[1] for r in rows]))
    link = (v @ v.T >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(link, False)
    root = np.arange(len(rows))
    near.join_up(root, *np.nonzero(link))
    return {int(i): (int(c), int(ids[t])) for i, c, t in zip(ids, link.sum(1), root)}


def test_links_match_brute_force(spark, monkeypatch):
    rows = sample(1)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    want = brute(rows, .98)
    assert sum(c for c, _ in want.values()) > 100
    for cell in (near._CELL, 16):  # the smaller one cuts the buckets into blocks
        monkeypatch.setattr(near, "_CELL", cell)
        assert {r.vec_id: (r.n_links, r.component_id) for r in near.near_vectors(frame).collect()} == want


def test_odd_vectors_link_with_nothing(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, [1.0, 2.0], 0), (2, [2.0, 4.0], 0), (3, [1.0, 2.0], None), (4, None, 0), (5, [0.0, 0.0], 0), (6, [0.0, 0.0], 0),
            (7, [1.0, None], 0), (8, [nan, 1.0], 0), (9, [inf, 1.0], 0), (10, [1.0, 2.0, 0.0], 0), (11, [], 0), (12, [1.0, 2.0], 1), (0, [1.0, 2.0], 0)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, node string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near.near_vectors(frame).collect()}
    assert got == {i: (2, 0) if i in (0, 1, 2) else (0, i) for i in range(13)}
    assert near.near_vectors(frame.limit(0)).count() == 0
