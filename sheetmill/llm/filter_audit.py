"""What each text filter removes, for every order in which the filters could run.

A document leaves at the first filter that it fails.  Which one that is follows
from two small matrices: which filters each mask of failures holds, and where each
filter stands in each order.  Adding them and taking the minimum over the filters
gives the step at which a mask leaves in an order, so documents need only be
counted by mask; the orders are worked out from the counts.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table, ship_package

# The filters, in the order of their bits in a mask of failures.
FILTERS = "ABCDE"
SHORT, REPETITIVE, LOUD, SYMBOLS, COPY = (1 << i for i in range(5))

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first
_SYMBOL = re.compile(rb"[#$%&*|]")
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failures(text: bytes) -> int:
    """The mask of the filters that a text fails by itself, that is of all but COPY."""
    words = text.split()  # bytes part at the ASCII spaces only
    upper, characters = len(text) - len(text.translate(None, _UPPER)), len(text.translate(None, _CONTINUED))
    return (SHORT * (len(words) < 50) | REPETITIVE * (100 * len(set(words)) < 65 * len(words))
            | LOUD * (100 * upper > 5 * characters) | SYMBOLS * bool(_SYMBOL.search(text)))


def _judged(batches):
    for batch in batches:
        texts = [t.as_py() or b"" for t in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([failures(t) for t in texts], pa.int32()),
             pa.array([xxhash.xxh3_128_digest(t) for t in texts], pa.binary())], ["doc_id", "part", "fails", "digest"])


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, n, n_good, n_toxic): documents of each source by the mask of filters that they fail.

    A text is a copy if a smaller doc_id has the same one.  A null text is empty,
    a null source the part ''.  A row without a doc_id is no copy, and rows that
    share one are not copies of each other.  A document is good or toxic if any of
    its labels says so.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                        F.col("text").cast("binary").alias("text"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = ["digest", "part", "fails", "good", "toxic"]
    judged = texts.mapInArrow(_judged, "doc_id long, part string, fails int, digest binary").join(marks, "doc_id", "left")
    # copies are counted before they meet, so the rows of a text are at most its sources and labels
    alike = judged.groupBy("doc_id", *kind).agg(F.count("*").alias("n")).groupBy(*kind).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_unnamed"))
    leads = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    alike = alike.withColumn("originals", F.col("n_unnamed") + F.when(leads, F.col("n_first")).otherwise(0))
    split = F.array(F.struct("fails", F.col("originals").alias("n")),
                    F.struct(F.col("fails").bitwiseOR(F.lit(COPY)).alias("fails"), (F.col("n") - F.col("originals")).alias("n")))
    counted = alike.select("part", "good", "toxic", F.explode(split).alias("s")).select("part", "good", "toxic", "s.*")
    return counted.groupBy("part", "fails").agg(F.sum("n").alias("n"), *[
        F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(f"n_{c}") for c in ("good", "toxic")])


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the step (from 0; ``filters``: never) at which each mask leaves in each order."""
    orders = np.array(list(itertools.permutations(range(filters))))
    place = np.argsort(orders, axis=1)
    passes = ~np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    return orders, np.minimum((passes * filters)[:, None] + place[None], filters).min(axis=2)


def order_effects(counts: np.ndarray, filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders, and for each order and step the seven counts of :func:`audit_orders`.

    ``counts`` has a row for each mask: all of its documents, the good and the toxic ones.
    """
    orders, leaves = removal_steps(filters)
    gone = np.zeros((len(orders), filters + 1, 3), np.int64)
    np.add.at(gone, (np.arange(len(orders)), leaves), counts[:, None])
    gone = gone[:, :filters]
    removed = gone[..., 0]
    masks = np.arange(1 << filters)
    failing = np.array([counts[masks >> f & 1 == 1, 0].sum() for f in range(filters)])
    shapley = np.zeros(filters, np.int64)
    np.add.at(shapley, orders, removed)
    kept = counts[:, 0].sum() - np.cumsum(removed, axis=1)
    return orders, np.stack([kept, removed, failing[orders] - removed, counts[1 << orders, 0], gone[..., 1], gone[..., 2], shapley[orders]], axis=2)


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """The effect of each filter at each step of every order, for each part.

    ``counts`` has a row (part, fails, n, n_good, n_toxic) for each part and mask
    of failures; bit i of the mask stands for the i-th letter of ``filters``.
    Returns part, filter_order, step (from 1) and the documents kept after the
    step, removed by it, redundant (failing its filter but removed earlier),
    unique_fails (failing only its filter), good_lost, toxic_lost, and shapley, the
    filter's removals summed over all orders.
    """
    ship_package(counts.sparkSession)
    size, names = len(filters), ["part", "filter_order", "step", *_COUNTS]

    def run(batches):
        for batch in batches:
            for part, masks in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                table = np.zeros((1 << size, 3), np.int64)
                for m in masks:
                    table[m["fails"]] = m["n"], m["n_good"], m["n_toxic"]
                orders, effects = order_effects(table, size)
                written = ["".join(filters[f] for f in order) for order in orders.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(orders) * size), pa.array(np.repeat(written, size).tolist()),
                     pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders))), *map(pa.array, effects.reshape(-1, len(_COUNTS)).T)], names)

    masks = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "n_good", "n_toxic")).alias("masks"))
    return masks.mapInArrow(run, f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in _COUNTS)}")


def filter_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, step by step, in all of their 120 orders."""
    return audit_orders(count_failures(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")))
