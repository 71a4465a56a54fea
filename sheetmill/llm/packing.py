"""Packing documents into training sequences of a fixed length.

Documents are packed in stretches, so that a sequence holds documents that are
near each other.  Only the histogram of a stretch's piece lengths
matters for the packing.  Lengths are placed longest first, each into the
shortest packs that have room; packs of one make are counted, not listed.  The
n-th piece of a length then takes the n-th place that the packs have for it.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table, ship_package
from .common import file_order, stored, with_place
from .encoding import encoder, tokenizer_file


def pack_lengths(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """(number of packs, lengths in them) for all pieces of a histogram {length: count}."""
    packs: list[tuple[int, int, int, tuple[int, ...]]] = []  # by filled length; the number breaks ties
    made = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if packs and packs[0][0] + length <= size:
                filled, _, count, lengths = heapq.heappop(packs)
                used = min(count, left)
                if count > used:
                    heapq.heappush(packs, (filled, made, count - used, lengths))
                    made += 1
            else:
                filled, used, lengths = 0, left, ()
            heapq.heappush(packs, (filled + length, made, used, (*lengths, length)))
            made += 1
            left -= used
    return [(count, lengths) for _, _, count, lengths in sorted(packs)]


def sequences(lengths: list[int], size: int) -> list[list[int]]:
    """Which of the pieces with these ``lengths`` each sequence holds; sequences are in the order of their pieces' mean number."""
    waiting = defaultdict(list)
    for piece in range(len(lengths) - 1, -1, -1):
        waiting[lengths[piece]].append(piece)
    made = [[waiting[length].pop() for length in pack] for count, pack in pack_lengths(Counter(lengths), size) for _ in range(count)]
    return sorted(made, key=lambda pieces: sum(pieces) / len(pieces))


_PACKED = "doc_id long, start long, length long, doc_tokens long, number long, offset long, ids array<int>, file string, row long"
_NAMES = [c.split()[0] for c in _PACKED.split(", ")]


def _packed(path: str | None, size: int, end_id: int, stretch: int, by_file: bool):
    end = np.array([end_id], "<u4").tobytes()

    def packed(pieces, number, file, first):
        rows, ids = [], []
        for number, members in enumerate(sequences([p[2] for p in pieces], size), number):
            offset = 0
            for doc, start, length, doc_tokens, piece in map(pieces.__getitem__, members):
                rows.append((doc, start, length, doc_tokens, number, offset))
                ids.append(piece)
                offset += length
        columns = [pa.array(x, pa.int64()) for x in zip(*rows)]
        ends = np.cumsum([0, *(r[2] for r in rows)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        return pa.RecordBatch.from_arrays([*columns, lists, pa.array([file] * len(rows)), pa.array([first] * len(rows))], _NAMES), number + 1

    def run(batches):
        encode = encoder(tokenizer_file(path)).encode
        pieces, held, number, file, first = [], 0, 0, None, 0
        for batch in batches:
            for doc, text, name, row in zip(batch.column(0).to_pylist(), batch.column(1), *(batch.column(i).to_pylist() for i in (2, 3))):
                if file is None or by_file and name != file:  # sequences are numbered from the first row of a file that the task reads
                    if pieces:
                        yield packed(pieces, number, file, first)[0]
                    pieces, held, number, file, first = [], 0, 0, name, row
                ids = encode(text.as_py() or "") + end
                for at in range(0, len(ids), size * 4):
                    piece = ids[at:at + size * 4]
                    pieces.append((doc, at // 4, len(piece) // 4, len(ids) // 4, piece))
                held += len(ids) // 4
                if held >= stretch * size:
                    out, number = packed(pieces, number, file, first)
                    yield out
                    pieces, held = [], 0
        if pieces:
            yield packed(pieces, number, file, first)[0]
    return run


def _with_sums(batches):
    for batch in batches:
        ids = batch.column(batch.schema.get_field_index("ids"))
        values, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[s:e]) for s, e in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64()), *batch.columns[3:]],
                                         [*batch.schema.names[:3], "ids_crc32", *batch.schema.names[3:]])


def pack(docs: DataFrame, size: int = 2048, tokenizer: str | None = None, end_id: int = 1, stretch: int = 4096, in_order: bool = True) -> DataFrame:
    """Write all tokens of ``docs`` as sequences of at most ``size`` tokens and read them back.

    A document is its text's ids and ``end_id``.  It is cut after every ``size``
    tokens; the rest shares a sequence with those of others.  Returns a row for
    each piece: doc_id, start and length in the document, CRC-32 of the ids,
    doc_tokens, its place as sequence_id and offset, and its ids.  The rows of a
    sequence stand together by offset, and their ids in a row are the sequence.
    Documents are packed where they are read.  With ``in_order``, sequences follow
    the order of ``docs``: for a table read from Parquet, that of its files' names
    and of the rows in them.  Documents that fill ``stretch`` sequences are packed
    together: more leave less room unused, fewer keep documents nearer to their
    place.  A null text is empty; repeated rows are packed as often as they occur.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    placed = with_place(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text", "__place.file", "__place.row")
    packed = stored(placed.mapInArrow(_packed(tokenizer, size, end_id, stretch, in_order), _PACKED), "sequences")
    # one row for each file and task at most
    before = F.coalesce(F.sum("made").over(Window.orderBy(*file_order(F.col("file")), "row").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = packed.groupBy("file", "row").agg((F.max("number") + 1).alias("made")).select("file", "row", before.alias("before"))
    return (packed.join(F.broadcast(parts), ["file", "row"])
            .select("doc_id", "start", "length", "doc_tokens", (F.col("before") + F.col("number")).alias("sequence_id"), "offset", "ids")
            .mapInArrow(_with_sums, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as training sequences of 2,048 tokens and return where each piece of them stands."""
    return pack(read_table(spark, tables_dir, "documents"), in_order=False).drop("ids")
