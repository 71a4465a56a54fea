"""Encoding, token files and packing: equal to the plain tokenizer, and whole after a round trip."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sheetmill.llm import encoding
from sheetmill.llm.common import stored
from sheetmill.llm.packing import pack, pack_lengths
from sheetmill.llm.token_files import read_tokens, token_file_index, write_tokens

SCHEMA = "doc_id long, text string, ids string"


def texts():
    """Made-up texts with all sorts of spaces and symbols."""
    r = random.Random(2)
    parts = ["the", "Wort", "ñandú", "it's", "42", "3.14", "...", "x" * 30, "<|endoftext|>", "日本", "a b", "\x1c", "\U0001f600", "can't", "#$%"]
    spaces = [" ", " ", " ", "\n", "  ", "\n\n", "\t", " \n ", "\r\n", " ", " ", ""]
    return ["".join(r.choice(parts) + r.choice(spaces) for _ in range(r.randint(0, 60))) for _ in range(300)] + ["", " ", "\n\n", " a", "a "]


@pytest.fixture(scope="module")
def plain():
    t = encoding.Tokenizer.from_file(encoding.tokenizer_file(None))
    return lambda text: t.encode(text, add_special_tokens=False).ids


def test_pieces_give_the_ids_of_whole_texts(plain, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED", 200)
    e = encoding.Encoder(encoding.tokenizer_file(None))
    for text in texts():
        assert np.frombuffer(e.encode(text), "<u4").tolist() == plain(text), repr(text)


def test_token_files_round_trip(spark, scratch_dir, plain):
    rows = [(i * 7 % 311, t, "x") for i, t in enumerate(texts())] + [(500, None, "x"), (500, None, "x")]
    path = scratch_dir + "/tokens"
    write_tokens(spark.createDataFrame(rows, SCHEMA), path)
    files = read_tokens(spark, path)
    want = sorted((d, [*plain(t or ""), 2]) for d, t, _ in rows)
    assert sorted((r.doc_id, r.ids) for r in files.collect()) == want
    assert [r.ids for r in read_tokens(spark, path, [14]).collect()] == [x for d, x in want if d == 14]
    index = sorted((r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in token_file_index(files).collect())
    at = 0
    for (doc, ids), row in zip(want, index):
        assert row == (doc, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_every_token_has_one_place(spark, plain):
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(500, None, "x"), (3, texts()[3], "x"), (900, "word " * 500, "x")]
    got = pack(spark.createDataFrame(rows, SCHEMA), size=128).collect()
    have = Counter()
    for doc, text, _ in rows:
        ids = [*plain(text or ""), 1]
        for at in range(0, len(ids), 128):
            have[doc, at, len(ids[at:at + 128]), zlib.crc32(np.array(ids[at:at + 128], "<u4").tobytes()), len(ids)] += 1
    assert Counter(tuple(r)[:5] for r in got) == have
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 128
    assert sum(r.length for r in got) > .9 * 128 * len(sequences)
    assert pack(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sequences_hold_the_ids_of_their_documents(spark, plain):
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(900, "word " * 500, "x")]
    got = pack(spark.createDataFrame(rows, SCHEMA), size=128).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        sequences[r.sequence_id] += r.ids
    for r in sorted(got, key=lambda r: (r.doc_id, r.start)):
        documents[r.doc_id] += sequences[r.sequence_id][r.offset:r.offset + r.length]
    assert documents == {doc: [*plain(text), 1] for doc, text, _ in rows}
    assert sorted(sequences) == list(range(len(sequences))) and max(map(len, sequences.values())) <= 128


def test_sequences_follow_the_order_of_the_documents(spark):
    # each document is used twice, half a training apart; files differ in size, and ids say nothing about the order
    uses = [(i * 7919 % 3000, "word " * (i // 60), "x") for i in range(3000)] * 2
    got = pack(stored(spark.createDataFrame(uses, SCHEMA), "uses"), size=128, stretch=64).collect()
    last = max(r.sequence_id for r in got)
    seen = defaultdict(list)
    for r in got:
        seen[r.doc_id].append(r.sequence_id / last)
    assert all(len(s) == 2 and abs(max(s) - min(s) - .5) < .1 for s in seen.values())


def test_packs_hold_the_histogram():
    r = random.Random(1)
    histogram = {length: r.randint(1, 900) for length in range(1, 2049)}
    packs = pack_lengths(histogram, 2048)
    held = Counter()
    for count, lengths in packs:
        assert sum(lengths) <= 2048
        for length in lengths:
            held[length] += count
    assert held == histogram
    assert sum(a * b for a, b in histogram.items()) > .98 * 2048 * sum(c for c, _ in packs)
