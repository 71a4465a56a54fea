"""Removal of long byte strings that occur earlier in the corpus.

Passages are compared through a Burrows-Wheeler order of their suffixes: common
prefixes are derived by increasing length, extending every interval of suffixes
backwards by one byte at a time, and the expansion stops at the shortest length
that counts as a repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .repeats import byte_texts, merged, repeated_spans, with_spans


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``depth`` bytes, and each one's place in it."""
    n = len(text)
    wide = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | wide[i:i + n]
    width = 8
    while True:
        order = np.argsort(key)
        held = key[order]
        name = np.empty(n, np.uint64)
        name[order] = np.concatenate([[0], np.cumsum(held[1:] != held[:-1])]).astype(np.uint64)
        if width >= depth:
            break
        ahead = np.zeros(n, np.uint64)
        ahead[:max(n - width, 0)] = name[width:] + np.uint64(1)
        key, width = (name << np.uint64(32)) | ahead, width * 2
    place = np.empty(n, np.int32)
    place[order] = np.arange(n, dtype=np.int32)
    return order, place


def common_prefix_classes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix order, and for each place in it the class of equal ``depth``-byte prefixes.

    Neighbours in the order part at length k + 1 if their first bytes differ or
    if what follows those bytes, one backward step away in the transform, has
    parted at length k.  Only neighbours that have not parted yet are followed.
    """
    order, place = suffix_order(text, depth)
    n = len(text)
    after = place[(order + 1) % n]
    first = text[order]
    parted = np.ones(n, np.int32)
    parted[1:] = first[1:] != first[:-1]
    open_ = np.flatnonzero(parted == 0)
    a, b = after[open_], after[open_ - 1]
    for _ in range(depth - 1):
        interval = np.cumsum(parted, dtype=np.int32)
        split = interval[a] != interval[b]
        if split.any():
            parted[open_[split]] = 1
            open_, a, b = open_[~split], a[~split], b[~split]
        if not len(open_):
            break
    return order, np.cumsum(parted, dtype=np.int64)


def shared_bytes(docs: list[int], firsts: list[int], contents: list[bytes], window: int) -> list[tuple[int, int, int]]:
    """(passage, first, last) spans of windows that also start earlier in another of the passages."""
    text = np.frombuffer(b"".join(contents), np.uint8)
    sizes = np.array([len(c) for c in contents])
    begin = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inner = np.arange(len(text)) - begin[owner]
    whole = inner <= sizes[owner] - window
    doc, first = np.array(docs, np.int64), np.array(firsts, np.int64)
    when = (np.unique(doc, return_inverse=True)[1].astype(np.int64)[owner] << 40) + first[owner] + inner
    order, cls = common_prefix_classes(text, window)
    keep = whole[order]
    at, cls = order[keep], cls[keep]
    if not len(at):
        return []
    heads = np.flatnonzero(np.concatenate([[True], cls[1:] != cls[:-1]]))
    earliest = np.repeat(np.minimum.reduceat(when[at], heads), np.diff(np.append(heads, len(at))))
    again = np.zeros(len(text) + 2, np.int8)
    again[at[when[at] > earliest] + 1] = 1
    edge = np.diff(again)
    runs = zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1)
    return [(int(owner[s]), int(first[owner[s]] + inner[s]), int(first[owner[e]] + inner[e]) + window) for s, e in runs]


def _strip(batches):
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            cuts = [(s, min(e, len(text))) for s, e in merged((x["first"], x["last"]) for x in spans or ()) if s < len(text)]
            edges = [0, *(x for c in cuts for x in c), len(text)]
            rows.append((b"".join(text[s:e] for s, e in zip(edges[::2], edges[1::2])), [{"first": s, "last": e} for s, e in cuts]))
        kept, cuts = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(t) for t in batch.column(1).to_pylist()], pa.int64()), pa.array(kept, pa.binary()),
             pa.array(cuts, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))],
            ["doc_id", "n_bytes", "kept", "removed"])


def remove_repeated_bytes(docs: DataFrame, length: int = 100, core: int = 50) -> DataFrame:
    """Each document without the bytes of ``length``-byte strings that start earlier.

    Returns doc_id, n_bytes, kept (the remaining bytes joined) and removed (the
    maximal removed runs, from ``first`` up to but not including ``last``).
    Strings are judged on the texts as given.  Rows that share a doc_id count as
    copies of one document; a null text is empty; a row without a doc_id keeps
    its whole text.  Columns of ``docs`` other than doc_id and text are ignored.
    """
    texts = byte_texts(docs)
    spans = repeated_spans(texts.filter("doc_id is not null"), "bytes", length, core, shared_bytes, same_document=True)
    return (with_spans(texts, spans)
            .mapInArrow(_strip, "doc_id long, n_bytes long, kept binary, removed array<struct<first: long, last: long>>"))


def byte_repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated 100-byte strings takes from each document and what it leaves."""
    found = remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
