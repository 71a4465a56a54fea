"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

A vector is kept with summaries of its segments: the mean and the deviation of each.
For two vectors the products of the means, plus or minus the products of the
deviations, bound their inner product.  Rows are tried by summaries of a few long
segments first, then of more and shorter ones, and only those that may still
matter to an anchor are scored in full.

Anchors are taken in blocks that fit every task; each block is compared with all
rows where they lie, so rows are never shuffled.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import ship_package, work_dir
from .common import stored

# Segments of each level of summaries.
LEVELS = (2, 8)
# Numbers that a block of anchors holds, and scores worked out at once.
_BLOCK_NUMBERS = 1 << 20
_TILE_SCORES = 1 << 20
_FOUND = "anchor int, slot int, score long, vec_id long"


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, times the root of its length, so that products need no weights."""
    parts = np.array_split(vectors.astype(np.float64), min(segments, vectors.shape[1]), axis=1)
    scale = np.sqrt([p.shape[1] for p in parts])
    return np.stack([p.mean(axis=1) for p in parts], axis=1) * scale, np.stack([p.std(axis=1) for p in parts], axis=1) * scale


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors; beyond 64 bits, the nearest number that fits."""
    largest = float(np.abs(a.astype(np.float64)).max(initial=0)) * float(np.abs(b.astype(np.float64)).max(initial=0)) * a.shape[1]
    if largest < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return np.clip(a.astype(object) @ b.T.astype(object), -2 ** 63, 2 ** 63 - 1).astype(np.int64)


@dataclass
class Best:
    """The ``size`` best rows of each query so far: higher scores first, ties by smaller id."""

    queries: int
    size: int
    found: tuple = field(default_factory=lambda: tuple(np.zeros(0, np.int64) for _ in range(3)))

    def __post_init__(self):
        self.least = np.full(self.queries, np.iinfo(np.int64).min)

    def offer(self, scores: np.ndarray, wanted: np.ndarray, ids: np.ndarray) -> None:
        """Take in the ``wanted`` places of a table of scores, rows by queries."""
        row, query = np.nonzero(wanted & (scores >= self.least))
        query, score, vec = (np.concatenate(x) for x in zip(self.found, (query, scores[row, query], ids[row])))
        order = np.lexsort((vec, -score, query))
        query, score, vec = query[order], score[order], vec[order]
        nth = np.arange(len(query)) - np.searchsorted(query, query)
        keep = nth < self.size
        self.found = query[keep], score[keep], vec[keep]
        full = nth == self.size - 1
        self.least[query[full]] = score[full]


@dataclass
class Search:
    """For every anchor and slot, the best rows whose scores lie from ``low`` to ``high``.

    ``same`` asks for rows of the anchor's label, otherwise for rows of others.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    size: int

    def __call__(self, batches):
        anchors, slots = self.low.shape
        best = [Best(anchors, self.size) for _ in range(slots)]
        levels = [summaries(self.vectors, n) for n in LEVELS]
        tile = max(_TILE_SCORES // anchors, 1)
        for batch in batches:
            for at in range(0, batch.num_rows, tile):
                part = batch.slice(at, tile)
                ids, labels = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                flat = part.column(2).flatten().to_numpy(zero_copy_only=False)
                self._compare(best, levels, ids, labels, flat.reshape(len(ids), -1), part.column(3), part.column(4))
        for slot, b in enumerate(best):
            query, score, vec = b.found
            yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(np.full(len(query), slot, np.int32)),
                                              pa.array(score), pa.array(vec)], ["anchor", "slot", "score", "vec_id"])

    def _compare(self, best, levels, ids, labels, vectors, means, deviations):
        open_ = ((labels[:, None] == self.labels) == self.same) & (ids[:, None] != self.ids)
        means, deviations = (x.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1) for x in (means, deviations))
        floor = np.maximum(self.low, np.stack([b.least for b in best], axis=1)).min(axis=1)
        ceiling, at = self.high.max(axis=1), 0
        for mean, deviation in levels:
            here = slice(at, at + mean.shape[1])
            middle, reach = means[:, here] @ mean.T, deviations[:, here] @ deviation.T
            slack = 1 + 1e-9 * (np.abs(middle) + reach)  # for rounding
            most, least = (np.clip(x, -2.0 ** 63, 2.0 ** 63) for x in (middle + reach + slack, middle - reach - slack))
            open_ &= (most >= floor) & (least <= ceiling)
            rows = open_.any(axis=1)
            ids, vectors, means, deviations, open_ = ids[rows], vectors[rows], means[rows], deviations[rows], open_[rows]
            at = here.stop
        scores = inner_products(vectors, self.vectors)
        for slot, b in enumerate(best):
            b.offer(scores, open_ & (scores >= self.low[:, slot]) & (scores <= self.high[:, slot]), ids)


def _summarised(batches):
    for batch in batches:
        flat = batch.column(2).flatten().to_numpy(zero_copy_only=False)
        vectors = flat.reshape(batch.num_rows, -1) if batch.num_rows else np.zeros((0, 1), np.int64)
        means, deviations = (np.concatenate(x, axis=1).tolist() for x in zip(*(summaries(vectors, n) for n in LEVELS)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(means, pa.list_(pa.float64())), pa.array(deviations, pa.list_(pa.float64()))],
                                         [*batch.schema.names, "means", "deviations"])


def _top(found: DataFrame, size: int) -> DataFrame:
    """The best ``size`` rows of each anchor and slot among those that the tasks found, with their rank."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Mine negatives for the anchors, the rows whose vec_id is divisible by ``every``.

    ``vectors`` has vec_id, label and embedding, an array of whole numbers; a score
    is an inner product with the anchor.  An anchor's positives are the best other
    rows of its label.  For each of them, the best rows of other labels with at
    least ``percent`` percent of its score, and no more than it, are returned as
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Higher scores come first, ties by smaller vec_id.  Rows without a vec_id, a
    label or a vector, or with a null in it, take no part, and vectors of different
    lengths never meet.  Rows that share a vec_id are rows of their own, but never
    partners of each other.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    v = F.col("embedding").cast("array<long>")
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull())
    rows = stored(vectors.filter(sound).select(F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("label"), v.alias("v")), "whole-vectors")
    path = work_dir(spark, "llm", f"negatives-{uuid.uuid4().hex}")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for (length,) in rows.select(F.size("v")).distinct().collect():
        summed = stored(rows.filter(F.size("v") == length).mapInArrow(_summarised, "vec_id long, label long, v array<long>, means array<double>, deviations array<double>"), "summaries")
        asked = summed.filter(F.col("vec_id") % every == 0)
        blocks = math.ceil(asked.count() * length / _BLOCK_NUMBERS)
        for block in range(blocks):
            anchors = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "label", "v").collect()
            if anchors:
                _mine(summed, anchors, positives, negatives, percent).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _mine(rows: DataFrame, anchors, positives: int, negatives: int, percent: int) -> DataFrame:
    """The negatives of a block of anchors."""
    spark = rows.sparkSession
    ids, labels = (np.array([a[i] for a in anchors], np.int64) for i in (0, 1))
    values = np.array([a[2] for a in anchors], np.int64)
    least, most = np.iinfo(np.int64).min, np.iinfo(np.int64).max
    any_ = np.full((len(anchors), 1), least), np.full((len(anchors), 1), most)
    near = _top(rows.mapInArrow(Search(ids, labels, values, *any_, True, positives), _FOUND), positives).collect()
    low, high = np.full((len(anchors), positives), most), np.full((len(anchors), positives), least)  # no score lies between these
    for p in near:
        low[p.anchor, p.rank - 1], high[p.anchor, p.rank - 1] = -(-percent * p.score // 100), p.score
    pairs = spark.createDataFrame([(p.anchor, p.rank - 1, int(ids[p.anchor]), p.vec_id, p.score) for p in near],
                                  "anchor int, slot int, anchor_id long, positive_id long, positive_score long")
    found = _top(rows.mapInArrow(Search(ids, labels, values, low, high, False, negatives), _FOUND), negatives)
    return found.join(F.broadcast(pairs), ["anchor", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
