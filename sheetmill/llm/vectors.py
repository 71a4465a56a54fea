"""Near-duplicate embeddings, by binary codes of randomly rotated vectors.

A rotated unit vector is coded by the signs of its components, with the length
of its projection on that code as a correction factor.  Code and factor give an
unbiased estimate of the inner product with any other vector, and a bound on its
error; only pairs that the bound leaves open are worked out in full.

Which vectors meet at all is also decided by signs: vectors meet if all signs of
one of several tables agree.  The number of tables keeps the chance that a pair
right at the threshold never meets below one in a million.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, ship_package
from .common import stored
from .components import components

_MISSED = 1e-6
# Standard errors that an estimate may be off.
_SURE = 5.0
# Vectors that share a table's signs are compared in cells of at most about so many.
_CELL = 16_384
_ROWS = 1024


def tables_for(n: int, threshold: float) -> tuple[int, int]:
    """(tables, signs in each) for ``n`` vectors of a label: about 500 unrelated ones share a table's signs."""
    signs = min(max(4, math.ceil(math.log2(max(n, 1) / 500))), 60)
    agree = (1 - math.acos(threshold) / math.pi) ** signs
    return math.ceil(math.log(_MISSED) / math.log(1 - agree)), signs


@functools.lru_cache(maxsize=8)
def rotations(size: int, count: int) -> np.ndarray:
    """``count`` random rotations of ``size``-dimensional space, side by side; the same in every process."""
    r = np.random.default_rng(size)
    return np.concatenate([np.linalg.qr(r.standard_normal((size, size)))[0] for _ in range(count)], axis=1)


def units(vectors: np.ndarray) -> np.ndarray:
    v = vectors.astype(np.float64)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _keys(tables: int, signs: int):
    powers = 1 << np.arange(signs, dtype=np.int64)

    def run(batches):
        for batch in batches:
            nodes, raws, keys = [], [], []
            rows = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for size in sorted({len(v) for _, v in rows}):
                same = [(node, v) for node, v in rows if len(v) == size]
                vectors = np.array([v for _, v in same], np.float64)
                turned = units(vectors) @ rotations(size, -(-tables * signs // size))
                found = (turned[:, :tables * signs] > 0).reshape(len(same), tables, signs) @ powers
                nodes += [node for node, _ in same]
                raws += [v.tobytes() for v in vectors]
                keys += found.tolist()
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(raws, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                                             ["node", "vector", "keys"])
    return run


def join_up(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each pair; ``root`` leads every member to the smallest of its set."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def linked(vectors, keys, weights, side, table: int, threshold: float):
    """(number of links first found in this table, root) for each vector of a cell.

    ``side`` parts the cell in two if only pairs across it are wanted (else None).
    """
    v = units(vectors)
    n, size = v.shape
    turned = (v @ rotations(size, 1)).astype(np.float32)
    code = np.where(turned > 0, np.float32(1), np.float32(-1)) / np.float32(math.sqrt(size))
    factor = np.einsum("ij,ij->i", code, turned)
    slack = _SURE * np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor / math.sqrt(max(size - 1, 1)) + 1e-4
    counts, root = np.zeros(n, np.int64), np.arange(n)
    for i in range(0, n, _ROWS):
        estimate = (code[i:i + _ROWS] @ turned[i:].T) / factor[i:i + _ROWS, None]
        a, b = np.nonzero(estimate >= threshold - slack[i:i + _ROWS, None])
        a, b = a + i, b + i
        open_ = (a < b) if side is None else (a < b) & (side[a] != side[b])
        a, b = a[open_], b[open_]
        near = np.concatenate([np.einsum("ij,ij->i", v[a[k:k + 65536]], v[b[k:k + 65536]]) >= threshold for k in range(0, len(a), 65536)] or [np.zeros(0, bool)])
        a, b = a[near], b[near]
        join_up(root, a, b)
        fresh = np.ones(len(a), bool)
        for t in range(table):
            fresh &= keys[a, t] != keys[b, t]
        a, b = a[fresh], b[fresh]
        np.add.at(counts, a, weights[b])
        np.add.at(counts, b, weights[a])
    return counts, root


def _links(threshold: float):
    def run(table):
        cols = {c: table.column(c) for c in table.column_names}
        low, high = cols["low"][0].as_py(), cols["high"][0].as_py()
        nodes = np.array(cols["node"].to_pylist(), np.int64)
        order = np.argsort(nodes, kind="stable")
        vectors = np.frombuffer(b"".join(cols["vector"].to_pylist()), np.float64).reshape(len(nodes), -1)[order]
        keys = np.array(cols["keys"].to_pylist(), np.int64)[order]
        weights, block = np.array(cols["weight"].to_pylist(), np.int64)[order], np.array(cols["block"].to_pylist())[order]
        counts, root = linked(vectors, keys, weights, None if low == high else block, cols["table"][0].as_py(), threshold)
        nodes = nodes[order]
        some = (counts > 0) | (root != np.arange(len(nodes)))
        return pa.table({"node": nodes[some], "links": counts[some], "root": nodes[root[some]]})
    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns vec_id, n_links (other vectors linked directly) and component_id
    (smallest vec_id reachable).  Equal vectors are compared once and counted as
    often as they occur.  A vector that is null, empty or zero, or holds a null
    or non-finite component, and one without a label or vec_id, links with
    nothing; vectors of different lengths don't link.  Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    v = F.col("embedding").cast("array<double>")
    sound = (F.col("label").isNotNull() & F.col("vec_id").isNotNull()
             & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("v", lambda x: x != 0))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label"), v.alias("v"))
            .select("vec_id", F.when(sound, F.struct("label", "v")).alias("same")))
    classes = stored(rows.filter("same is not null").groupBy("same").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight")), "vector-classes")
    largest = classes.groupBy("same.label").count().agg(F.max("count")).first()[0]
    tables, signs = tables_for(largest or 0, threshold)
    keyed = classes.select("node", "same.v").mapInArrow(_keys(tables, signs), "node long, vector binary, keys array<long>")
    met = (classes.select("node", "weight", "same.label").join(keyed, "node")
           .select("node", "weight", "vector", "keys", "label", F.posexplode("keys").alias("table", "signs"))
           .withColumn("bucket", F.xxhash64("label", "table", "signs", F.length("vector"))))
    # buckets of very many vectors are cut into blocks, and each pair of blocks is compared in a cell of its own
    large = met.groupBy("bucket").agg(F.count("*").alias("n")).filter(F.col("n") > _CELL)
    blocks = F.coalesce(F.ceil(F.col("n") / (_CELL // 2)), F.lit(1))
    cells = (met.drop("label", "signs").join(large, "bucket", "left").withColumn("blocks", blocks.cast("int"))
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    links = stored(cells.select("bucket", "low", "high", "block", "table", "node", "weight", "vector", "keys")
                   .groupBy("bucket", "low", "high").applyInArrow(_links(threshold), "node long, links long, root long"), "vector-links")
    groups = components(links.select("node", "root"), "node", "root")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = (classes.join(counts, "node", "left").join(groups, "node", "left")
             .select("same", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    return (rows.join(found, "same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of at least 0.98; one of each group is kept."""
    found = near_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
