"""Repeated byte strings and word passages, against brute force on small corpora."""

import hashlib
import random

import numpy as np
import pytest

from sheetmill.llm.byte_repeats import common_prefix_classes, remove_repeated_bytes
from sheetmill.llm.word_repeats import SuffixAutomaton, remove_repeated_passages

SCHEMA = "doc_id long, text string, spans string"


def corpus(seed):
    """Made-up texts that share passages in various ways."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdeñ", k=r.randint(1, 7))) for _ in range(60)]
    passages = [" ".join(r.choices(words, k=r.randint(10, 60))) for _ in range(5)]
    out = []
    for i in range(60):
        parts = [r.choice(passages) if r.random() < .4 else " ".join(r.choices(words, k=r.randint(0, 40))) for _ in range(r.randint(0, 5))]
        out.append(r.choice([" ", "\n", "  "]).join(parts))
    out[7] = out[3]
    out[20] = "x" * 350
    out[21] = "y" + "x" * 240
    out[22] = None
    out[23] = "la " * 50
    out[24] = "la " * 40
    out[25] = "b" + "ab" * 170
    out[26] = "one two " * 60
    out[27] = "x two " + "one two " * 50 + "x"
    out[28] = "abc" * 90 + "x" * 120
    return [(i * 3 + 1, t, "extra") for i, t in enumerate(out)]


def brute_bytes(rows, length):
    seen, out = set(), {}
    for doc, text, _ in sorted(rows):
        b = (text or "").encode()
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            w = b[i:i + length]
            if w in seen:
                gone[i:i + length] = True
            seen.add(w)
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out[doc] = (len(b), kept, int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()))
    return out


def brute_words(rows, length):
    seen, out = {}, {}
    for doc, text, _ in sorted(rows):
        w = (text or "").encode().split()
        windows = [tuple(w[i:i + length]) for i in range(len(w) - length + 1)]
        gone = {j for i, x in enumerate(windows) if seen.get(x, doc) < doc for j in range(i, i + length)}
        for x in windows:
            seen.setdefault(x, doc)
        out[doc] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes_match_brute_force(spark, seed):
    rows = corpus(seed)
    got = {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.removed)) for r in remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_bytes(rows, 100)


@pytest.mark.parametrize("seed", [3, 4])
def test_repeated_passages_match_brute_force(spark, seed):
    rows = corpus(seed)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_words(rows, 13)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_table_repeated_rows_and_missing_ids(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(f"word{i}" for i in range(40))
    got = remove(spark.createDataFrame([(1, text, ""), (1, text, ""), (2, text, ""), (None, text, "")], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, len(r.removed)) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 1)]


@pytest.mark.parametrize("remove, size", [(remove_repeated_bytes, 100), (remove_repeated_passages, 0)])
def test_very_long_text_of_one_repeated_piece(spark, remove, size):
    text = "x" * 3_000_000 if size else "x " * 3_000_000
    got = {r.doc_id: r for r in remove(spark.createDataFrame([(2, text, ""), (1, text, "")], SCHEMA)).collect()}
    if size:
        # only the first byte of the first window stands in no repeated one
        assert (bytes(got[1].kept), bytes(got[2].kept)) == (b"x", b"")
    else:
        assert (got[1].n_removed, got[2].n_removed) == (0, 3_000_000)


def test_prefix_classes_part_at_the_first_difference():
    text = np.frombuffer(b"abcabdabcabe", np.uint8)
    order, cls = common_prefix_classes(text, 3)
    of = dict(zip(order.tolist(), cls.tolist()))
    assert of[0] == of[6] and of[0] != of[3] and of[1] == of[7]


def test_automaton_gives_the_first_document_of_each_match():
    a = SuffixAutomaton()
    a.add([1, 2, 3, 4], 5)
    a.add([9, 2, 3, 4], 2)
    a.add([1, 2, 3, 4], 1)
    a.close()
    assert list(a.matches([2, 3, 4, 1, 2, 3, 9], 3)) == [(3, 1), (6, 1)]
    assert list(a.matches([9, 2, 3], 3)) == [(3, 2)]
