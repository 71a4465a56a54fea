"""Hard negatives against brute force over all pairs."""

import numpy as np
import pytest

from sheetmill.llm import hard_negatives as hard


def brute(rows, every=100, positives=5, negatives=5, percent=80):
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] and None not in r[2]]
    out = set()
    for a, label, v in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, other, w in rows if i != a and len(w) == len(v))
        for p, i, _ in [s for s in scored if s[2]][:positives]:
            close = [(n, j) for n, j, same in scored if not same and percent * -p <= 100 * -n <= 100 * -p]
            out |= {(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(close[:negatives], 1)}
    return out


@pytest.mark.parametrize("block", [1 << 20, 40])
def test_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard, "_BLOCK_NUMBERS", block)  # the smaller one makes several blocks of anchors
    r = np.random.default_rng(block)
    base = r.integers(-90, 90, (12, 11))
    # ties, copies and labels of a few and of many rows
    rows = [(i, int(r.choice([0, 0, 0, 1, 2])), [int(x) for x in base[r.integers(12)] + r.integers(-3, 4, 11) * r.integers(0, 2)]) for i in range(700)]
    frame = spark.createDataFrame([(*x, "x") for x in rows], "vec_id long, label int, embedding array<long>, score string").repartition(5)
    got = hard.hard_negatives(frame).collect()
    want = brute(rows)
    assert len(got) == len(want) > 50 and {tuple(g) for g in got} == want


def test_odd_rows_take_no_part(spark):
    huge = 1 << 40
    rows = [(0, 0, [3, 4]), (1, 0, [3, 4]), (2, 1, [3, 4]), (3, None, [3, 4]), (4, 1, None), (5, 1, [3, None]), (6, 1, []), (None, 1, [3, 4]),
            (7, 1, [3, 4, 0]), (100, 5, [0, 0]), (101, 5, [0, 0]), (200, 0, [-huge, 0, huge]), (201, 0, [-huge, 1, huge]), (202, 3, [-huge, 0, huge])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<long>")
    most = (1 << 63) - 1
    want = {r for r in brute(rows) if r[0] != 200} | {(200, 201, 1, 202, most, most)}
    assert {tuple(r) for r in hard.hard_negatives(frame).collect()} == want and len(want) > 3
    assert hard.hard_negatives(frame.limit(0)).count() == 0


def test_summaries_bound_inner_products():
    r = np.random.default_rng(3)
    a, b = r.integers(-300, 300, (40, 13)), r.integers(-300, 300, (50, 13))
    exact = hard.inner_products(a, b)
    spans = []
    for segments in hard.LEVELS:
        (m, d), (n, e) = hard.summaries(a, segments), hard.summaries(b, segments)
        assert (np.abs(exact - m @ n.T) <= d @ e.T + 1e-6).all()
        spans.append((d @ e.T).mean())
    assert spans[1] < spans[0]
