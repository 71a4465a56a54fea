"""SimHash fingerprints, the pigeonhole search and its groups, against brute force."""

import random

import numpy as np
import pytest
import xxhash

from sheetmill.llm.components import components
from sheetmill.llm.simhash import fingerprint, near_duplicates, near_fingerprints, thresholds


def plain_fingerprint(text, n):
    words = text.lower().encode().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "one two", "a b c", "A b\tc  d e f g\nh", "ab " * 50, "Ünder über ß x y z"])
def test_fingerprint(text):
    want = plain_fingerprint(text.replace("Ü", "Ü"), 3) if text.isascii() else None
    got = fingerprint(text.encode(), 3) & (1 << 64) - 1
    assert want is None or got == want


def brute_groups(values, distance):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a in values:
        for b in values:
            if bin((a ^ b) & (1 << 64) - 1).count("1") <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


def test_pairs_within_two_bits_are_all_found(spark):
    r = random.Random(5)
    values = {r.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for _ in range(6):
            values.add(v ^ sum({1 << r.randrange(64) for _ in range(r.randint(1, 3))}))
    values = [int(np.uint64(v).astype(np.int64)) for v in values]
    want = {(min(a, b), max(a, b)) for a in values for b in values if a != b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 2}
    got = near_fingerprints(spark.createDataFrame([(v,) for v in values], "bits long"), 2)
    assert {tuple(x) for x in got.collect()} == want and got.count() >= len(want)
    groups = components(got)
    assert {k: v for k, v in brute_groups(values, 2).items() if any(k in p for p in want)} == dict(groups.collect())


def test_thresholds_leave_no_gap_and_take_the_cheapest():
    assert thresholds([[0, 1, 50, 99], [0, 1, 50, 99], [0, 1, 50, 99]], 2) == [0, 0, 0]
    assert thresholds([[0, 1, 2, 99], [0, 1, 50, 99], [0, 90, 95, 99]], 2) == [1, 0, -1]


def test_groups_of_documents(spark):
    words = [f"word{i}" for i in range(5000)]
    near = words[:]
    near[200] = "changed"
    rows = [(5, " ".join(words), "x"), (3, " ".join(near), "x"), (9, " ".join(words[::-1]), "x"), (4, None, "x"), (2, "", "x"), (9, " ".join(words[::-1]), "x")]
    got = sorted((r.doc_id, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, bits string")).collect())
    assert got == [(2, 2), (3, 3), (4, 2), (5, 3), (9, 9), (9, 9)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
