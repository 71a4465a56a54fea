"""Finding passages that documents share, without comparing documents with each other.

A document is a sequence of units (bytes or words).  Every window of ``window``
units is represented by one of the ``core``-unit strings in it, the one with the
smallest hash.  Equal windows choose equal strings at equal places, so windows
can only repeat where their chosen strings do:

1. each document gives the places of its chosen strings (about two for every
   ``window - core`` units) with a hash of their surroundings, that is of all
   windows that can have chosen them;
2. where the surroundings equal earlier ones, all of their windows repeat;
3. where a string occurs in several different surroundings, these are cut out,
   once each, and an index over them tells which windows they share.

Step 3 reads little: copies of documents and of whole passages are settled by
step 2, whatever their number, and only the ends of shared passages remain.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import ship_package

_MULT = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_TABLE = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@functools.lru_cache(maxsize=1)
def _powers(size: int):
    """Powers of the hash multiplier and of its inverse, modulo 2**64."""
    up, down = np.ones(size, np.uint64), np.ones(size, np.uint64)
    up[1:], down[1:] = _MULT, pow(_MULT, -1, 1 << 64)
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Hashes:
    """Hashes of any stretch of a sequence, the same wherever the stretch stands."""

    def __init__(self, codes: np.ndarray):
        self.up, self.down = _powers(1 << max(16, (len(codes) + 1).bit_length()))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.up[:len(codes)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        return (self.sums[end] - self.sums[:-1][start]) * self.down[:len(self.sums) - 1][start]


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def byte_codes(text: bytes) -> np.ndarray:
    return _TABLE[np.frombuffer(text, np.uint8)]


def word_codes(text: bytes) -> np.ndarray:
    """A 64-bit code for each word of the text."""
    return _words(text)[0]


def _words(text: bytes):
    raw = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~_SPACE[raw]
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return mixed(Hashes(_TABLE[raw]).of(start, end) + (end - start).astype(np.uint64)) | np.uint64(1), start


def joined(texts: list[bytes], units: str):
    """The codes of several texts in a row, and where each text's begin (and the last's end)."""
    if units == "bytes":
        return byte_codes(b"".join(texts)), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    codes, start = _words(b" ".join(texts))
    return codes, np.searchsorted(start, np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]))


def _sliding(a: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    step = 1
    while step * 2 <= width:
        a = pick(a[:len(a) - step], a[step:])
        step *= 2
    rest = width - step
    return pick(a[:len(a) - rest], a[rest:]) if rest else a


def chosen(codes: np.ndarray, bounds: np.ndarray, window: int, core: int):
    """(hash, hash of the surroundings, text, first place, last place) of the strings that windows choose.

    ``bounds`` parts ``codes`` into texts; no window spans two of them.  If a string
    is chosen several times in a row in the same surroundings, as in a text of one
    repeated character, its places after the first are given as one; they are less
    than a window apart.
    """
    width = window - core + 1
    if len(codes) < window:
        return None
    hashes = Hashes(codes)
    h = mixed(hashes.of(slice(None, len(codes) - core + 1), slice(core, None)))
    least = _sliding(h, width, np.minimum)
    for end in bounds[1:-1].tolist():  # windows that would run into the next text choose nothing
        least[max(end - window + 1, 0):end] = 0
    pad = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([pad, least, pad]), width, np.maximum) == h)
    text = np.searchsorted(bounds, at, "right") - 1
    lo, hi = np.maximum(at - (window - core), bounds[text]), np.minimum(at + window, bounds[text + 1])
    around = mixed(hashes.of(lo, hi) + mixed((at - lo).astype(np.uint64) * np.uint64(1 << 20) + (hi - at).astype(np.uint64)))
    h = h[at]
    heads = np.ones(len(at) + 1, bool)
    heads[1:-1] = (h[1:] != h[:-1]) | (around[1:] != around[:-1]) | (text[1:] != text[:-1])
    heads[1:-1] |= heads[:-2]
    first, last = np.flatnonzero(heads[:-1]), np.flatnonzero(heads[1:])
    text = text[first]
    return h[first].view(np.int64), around[first].view(np.int64), text, at[first] - bounds[text], at[last] - bounds[text]


def merged(spans) -> list[tuple[int, int]]:
    """Overlapping and adjoining (start, end) spans as one, in order."""
    out: list[list[int]] = []
    for s, e in sorted(spans):
        if out and s <= out[-1][1]:
            out[-1][1] = max(out[-1][1], e)
        else:
            out.append([s, e])
    return [(s, e) for s, e in out]


def _places(units: str, window: int, core: int):
    def found(docs, texts):
        got = chosen(*joined(texts, units), window, core)
        if got:
            h, around, text, place, last = got
            yield pa.RecordBatch.from_arrays([pa.array(h), pa.array(around), pa.array(np.array(docs, np.int64)[text]), pa.array(place.astype(np.int32)),
                                              pa.array((last - place).astype(np.int32))], ["h", "around", "doc_id", "place", "more"])

    def run(batches):
        for batch in batches:
            docs, texts, held = [], [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                texts.append(text.as_py())
                held += len(texts[-1])
                if held > _JOINED_BYTES:
                    yield from found(docs, texts)
                    docs, texts, held = [], [], 0
            yield from found(docs, texts)
    return run


def _cut(units: str, window: int, core: int):
    """Known repeats as spans, and the surroundings that are still to be compared.

    ``more`` is how far a string's last place is from its first; what holds for one of its places holds for all.
    """
    kind = {"bytes": lambda text: np.frombuffer(text, np.uint8), "words": word_codes}[units]

    def run(batches):
        for batch in batches:
            rows = []
            for doc, text, marks in zip(*(batch.column(i).to_pylist() for i in range(3))):
                seq, known = None, []
                for m in marks:
                    lo = max(m["place"] - (window - core), 0)
                    if m["known"]:
                        known.append((lo, m["place"] + m["more"] + window))
                        continue
                    seq = kind(text) if seq is None else seq
                    rows.append((m["h"], doc, lo, m["more"], seq[lo:m["place"] + window].tobytes()))
                rows += [(doc, doc, s, e, None) for s, e in merged(known)]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), _CUT_TYPES)] if rows else
                                             [pa.array([], t) for t in _CUT_TYPES], ["h", "doc_id", "first", "last", "units"])
    return run


_CUT_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
_MARKS = "h long, doc_id long, first long, last long, units binary"
_SPANS = "doc_id long, first long, last long"
# Texts are hashed, and surroundings compared, in batches of about so many bytes, which fit a core's
# cache; a text, or the surroundings of one string, are never parted.
_JOINED_BYTES = 1 << 17
_BATCH_BYTES = 1 << 16


def _compare(shared, window: int):
    """Run ``shared`` over whole groups of surroundings, a batch of groups at a time."""
    def spans(group):
        found = shared([x[1] for x in group], [x[2] for x in group], [x[4] for x in group], window) if group else []
        return [(group[i][1], first, last + group[i][3]) for i, first, last in found]

    def run(batches):
        group, held, last = [], 0, None
        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[4] is None:
                    out.append(row[1:4])
                    continue
                if held > _BATCH_BYTES and row[0] != last:
                    out += spans(group)
                    group, held = [], 0
                group.append(row)
                held, last = held + len(row[4]), row[0]
            yield _span_batch(out)
        yield _span_batch(spans(group))
    return run


def _span_batch(rows):
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else ([], [], []))],
                                      ["doc_id", "first", "last"])


def repeated_spans(texts: DataFrame, units: str, window: int, core: int, shared, same_document: bool) -> DataFrame:
    """(doc_id, spans) of the units covered by windows that also start earlier.

    ``texts`` has doc_id and text as bytes, neither null.  Earlier means a smaller doc_id, and with
    ``same_document`` also an earlier start in the same document.  ``shared``
    compares surroundings: it gets their documents, first units and contents
    and returns (number of the surroundings, first, last) of the windows that repeat.
    """
    ship_package(texts.sparkSession)
    places = texts.mapInArrow(_places(units, window, core), "h long, around long, doc_id long, place int, more int").repartition("h")
    alike = Window.partitionBy("h", "around").orderBy("doc_id", "place")
    nth = F.rank().over(alike)
    known = (nth > 1) if same_document else (F.col("doc_id") > F.first("doc_id").over(alike))
    marks = (places.withColumn("nth", nth).withColumn("known", known)
             .withColumn("kinds", F.sum(F.when(F.col("nth") == 1, 1)).over(Window.partitionBy("h")))
             .filter("known or kinds > 1")
             .groupBy("doc_id").agg(F.collect_list(F.struct("place", "more", "h", "known")).alias("marks")))
    return (texts.join(marks, "doc_id").select("doc_id", "text", "marks")
            .mapInArrow(_cut(units, window, core), _MARKS)
            .repartition("h").sortWithinPartitions("h")
            .mapInArrow(_compare(shared, window), _SPANS)
            .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans")))


def byte_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of all rows, with texts as bytes; a null text is empty."""
    # a cast that changes nothing would hide from Spark that two joins shuffle the same texts
    doc_id = "doc_id" if docs.schema["doc_id"].dataType.typeName() == "long" else F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """(doc_id, text, spans) of all rows.  Those with a doc_id are dealt as :func:`repeated_spans` deals them, so Spark shuffles the texts once."""
    named, unnamed = texts.filter("doc_id is not null"), texts.filter("doc_id is null")
    return (named.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
            .union(unnamed.select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType))))
