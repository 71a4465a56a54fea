"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found by a generalised
pigeonhole: the 64 bits are dealt into partitions, bits that go together into
the same one, and each partition gets its own threshold.  Two fingerprints
within ``d`` bits agree up to the threshold in at least one partition as long as
the thresholds, plus one each, sum to ``d + 1``.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, ship_package
from .common import stored
from .components import components

_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
# Fingerprints whose bits are compared to see which go together.
_CORRELATED_ROWS = 20_000


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's shingles of words, as a signed 64-bit number."""
    words = text.lower().split()  # bytes: only A-Z change, and only ASCII spaces part words
    if not words:
        return 0
    line, ends, at = b" ".join(words), [], -1
    for w in words:
        at += len(w) + 1
        ends.append(at)
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], 42) for s, e in zip(starts, ends[min(shingle, len(words)) - 1:])], np.uint64)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, bits) with the SimHash of every document; a null text has no words and gives zero."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            bits = [fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, "doc_id long, bits long"))


def partition_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal 64 bit positions into equal partitions, each grown from the bits that correlate most."""
    on = ((bits[:, None].view(np.uint64) >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(float)
    with np.errstate(all="ignore"):
        alike = np.nan_to_num(np.abs(np.corrcoef(on, rowvar=False))) if len(bits) > 1 else np.zeros((64, 64))
    left, out = set(range(64)), []
    for n in range(parts):
        size = 64 // parts + (n < 64 % parts)
        group = [max(left, key=lambda i: (alike[i, sorted(left)].sum(), -i))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda i: (alike[i, group].sum(), -i)))
            left.remove(group[-1])
        out.append(sorted(group))
    return out


def thresholds(costs: list[list[float]], distance: int) -> list[int]:
    """The cheapest thresholds (-1: partition unused) that leave no pair within ``distance`` unfound.

    ``costs[i][t + 1]`` estimates the candidates of partition ``i`` at threshold ``t``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for t in range(-1, distance + 1 - used):
                option = (total + cost[t + 1], [*chosen, t])
                if used + t + 1 not in step or option < step[used + t + 1]:
                    step[used + t + 1] = option
        best = step
    return best[distance + 1][1]


def _part(bits: Column, group: list[int]) -> Column:
    return bits.bitwiseAND(F.lit(_mask(group)))


def _probe(part: int, group: list[int]):
    return lambda flip: F.struct(F.lit(part).alias("part"), _part(F.col("bits"), group).bitwiseXOR(flip).alias("value"))


def _mask(group) -> int:
    value = sum(1 << i for i in group)
    return value - (1 << 64) if value >> 63 else value


def near_fingerprints(prints: DataFrame, distance: int = 2, parts: int = 3) -> DataFrame:
    """(a, b) pairs of different fingerprints within ``distance`` bits; ``prints`` has them once each, as bits."""
    # which bits go together is judged on a bounded sample; it only affects speed
    sample = np.array([r[0] for r in prints.orderBy(F.xxhash64("bits")).limit(_CORRELATED_ROWS).collect()], np.int64)
    groups = partition_bits(sample, parts)
    # candidates at threshold 0, counted over all fingerprints: those that share a partition's value
    shared = prints.select(F.explode(F.array(*[F.struct(F.lit(i).alias("part"), _part(F.col("bits"), g).alias("value"))
                                               for i, g in enumerate(groups)])).alias("k")).groupBy("k").agg(F.count("*").alias("n"))
    pairs = dict(shared.groupBy("k.part").agg(F.sum(F.col("n").cast("double") * F.col("n"))).collect())
    costs = [[0.0] + [pairs.get(i, 0.0) * sum(1 for _ in _flips(g, t)) for t in range(distance + 1)] for i, g in enumerate(groups)]
    keys, probes = [], []
    for i, (group, t) in enumerate(zip(groups, thresholds(costs, distance))):
        if t >= 0:
            keys.append(F.array(F.struct(F.lit(i).alias("part"), _part(F.col("bits"), group).alias("value"))))
            flips = F.array(*[F.lit(_mask(f)) for f in _flips(group, t)])
            probes.append(F.transform(flips, _probe(i, group)))
    a = prints.select(F.col("bits").alias("a"), F.explode(F.concat(*probes)).alias("k")).select("a", "k.*")
    b = prints.select(F.col("bits").alias("b"), F.explode(F.concat(*keys)).alias("k")).select("b", "k.*")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return a.join(b, (a["part"] == b["part"]) & (a["value"] == b["value"]) & (F.col("a") < F.col("b")) & near).select("a", "b")


def _flips(group, most: int):
    """All choices of up to ``most`` bits of a partition."""
    return itertools.chain.from_iterable(itertools.combinations(group, n) for n in range(most + 1))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns doc_id, bits (the fingerprint) and component_id (the smallest doc_id
    of the group).  Texts without words have the fingerprint zero and are grouped
    like any others.  Repeated rows are returned as often as they occur; a null
    doc_id never names a group unless all of its rows lack one.  Columns of
    ``docs`` other than doc_id and text are ignored.
    """
    found = stored(fingerprints(docs, shingle), "fingerprints")
    first = stored(found.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = components(near_fingerprints(first.select("bits"), distance))
    named = first.join(groups, first["bits"] == groups["node"], "left").select("bits", "first", F.coalesce("component", "bits").alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return found.join(named.join(least, "component").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash of three-word shingles and its group of near copies, up to two bits a step."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
