"""Mixing sources to target weights that change over the course of training.

Each source has a weight at the start and at the end of training and changes
evenly between them.  The integral over the whole training is the source's share
of all words; the integral up to a moment tells how many of its words have been
asked for by then.  Turned around, that gives every document the moment at which
its source's demand reaches it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import running_total, stored, word_count

# Weights at the start and the end of training; sources take them in turn. Their means are 3, 1 and 2.
SCHEDULES = ((4.5, 1.5), (0.5, 1.5), (2.0, 2.0))


def source_targets(sizes: DataFrame, schedules=SCHEDULES, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """(source, source_size, target, opening, closing): the words that the mix takes from each source.

    ``share`` times all words are shared out by the sources' mean weights.  No
    target exceeds ``repeats`` times its source; what is over goes to the other
    sources by weight.  Sources take ``schedules`` in turn, by code point, null last.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(schedules)))
    pick = lambda i: F.element_at(F.array(*[F.lit(float(s[i])) for s in schedules]), turn + 1)
    weighed = (sources.withColumn("opening", pick(0)).withColumn("closing", pick(1))
               .withColumn("weight", (F.col("opening") + F.col("closing")) / 2).withColumn("most", F.col("source_size") * F.lit(float(repeats))))
    # sources reach their limit in order of limit per weight: once one can take its share, so can all after it
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy(F.lit(0))) * F.lit(float(min(share, repeats)))
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    shared = weighed.withColumn("level", F.when(level * F.col("weight") <= F.col("most"), level))
    common = F.first("level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (shared.withColumn("target", F.least(F.coalesce(common * F.col("weight"), F.col("most")), F.col("most")))
            .select("source", "source_size", "target", "opening", "closing"))


def plan_mix(docs: DataFrame, schedules=SCHEDULES, share: float = 1.5, repeats: int = 2, key: str | None = None) -> DataFrame:
    """How many words the mix takes of each document, and when.

    Returns doc_id, source, size (words), source_size, target, taken and
    positions: for each time the document is used, the moment of training, from
    0 to 1, at which its source's demand reaches it.  A source's documents are
    used in a fixed shuffled order, again from the first once all are used; the
    last one used is taken only as far as the target goes.  A null text has no
    words, and a document without words has no positions.  Rows that share a
    doc_id are documents of their own.  ``key`` names a column of numbers that
    tell all rows apart; it is returned too, and shuffles documents without a
    doc_id.  Other columns are ignored.
    """
    keys = [key] if key else []
    sizes = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                               word_count(F.col("text")).alias("size"), *keys).withColumn("turn", F.xxhash64(F.coalesce("doc_id", *keys))), "sizes")
    targets = source_targets(sizes, schedules, share, repeats).alias("t")
    start = running_total(sizes, "size", ["source"], ["turn", "doc_id", "size", *keys], "start").alias("d")
    rows = (start.join(targets, F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("d.*", "t.source_size", "t.target", "t.opening", "t.closing"))
    begins = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda k: F.col("start") + k * F.col("source_size"))
    goal = F.round("target")
    taken = F.aggregate(begins, F.lit(0.0), lambda sum_, b: sum_ + F.greatest(F.least(goal - b, F.col("size")), F.lit(0)))
    # demand by moment t is (opening * t + (closing - opening) * t^2 / 2) / mean weight * target
    asked = lambda b: F.try_divide(b, F.col("target")) * (F.col("opening") + F.col("closing")) / 2
    root = lambda b: F.sqrt(F.greatest(F.col("opening") ** 2 + 2 * (F.col("closing") - F.col("opening")) * asked(b), F.lit(0.0)))
    when = lambda b: F.coalesce(F.try_divide(2 * asked(b), F.col("opening") + root(b)), F.lit(0.0))
    positions = F.transform(F.filter(begins, lambda b: (b < goal) & (F.col("size") > 0)), when)
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), positions.alias("positions"), *keys)


def training_order(docs: DataFrame, plan: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` as training sees them: a row for each use, sorted by its moment.

    A document that the end of its source's target cuts is used whole if at
    least half of it is asked for.  ``key`` names the column by which ``plan``
    knows the rows; those that share a key, or lack one, share one decision.
    The columns are those of ``docs``.
    """
    uses = F.round(F.try_divide("taken", "size")).cast("int")
    moments = (plan.filter("taken > 0").select(key, F.slice("positions", 1, uses).alias("moments"))
               .groupBy(key).agg(F.max_by("moments", F.size("moments")).alias("moments")))
    d, m = docs.alias("d"), moments.alias("m")
    used = d.join(m, F.col(f"d.{key}").cast("long").eqNullSafe(F.col(f"m.{key}"))).select(F.struct("d.*").alias("doc"), F.explode("m.moments").alias("moment"))
    return used.repartitionByRange("moment").sortWithinPartitions("moment").select("doc.*")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training mix one and a half times the documents' words: what it takes of each document, in order of use."""
    plan = stored(plan_mix(read_table(spark, tables_dir, "documents")), "mix")
    first = F.element_at(F.col("positions"), 1)
    return (plan.select("doc_id", "size", "source_size", "target", "taken", "source", F.when(F.size("positions") > 0, first).alias("position"))
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))
