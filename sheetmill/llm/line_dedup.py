"""Removal of lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words.  Two sets can only be as similar as asked if
their rarest words overlap, so only these are compared: words are put in one
order for all lines, rarest first, and sets meet if they share one of their first
words (prefix filter) with enough words after it (position filter), are close in
size (length filter) and nearly agree in 128 bits that tell which groups hold an
odd number of their words.  The Jaccard similarity of those that remain is worked
out from the lines themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import let, stored

# Words are counted by groups of their hashes, so that the table of counts has a fixed size.
# Few words share one of so many groups, so rare words are told from common ones and few sets meet by chance.
_GROUPS = 1 << 18


def _words(text: Column) -> Column:
    """All words of a text; splitting at one plain character is much faster than at a pattern."""
    plain = text
    for space in "\t\n\x0b\f\r":
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    # few lines hold other spaces, and looking for them is faster than replacing each
    return F.array_remove(F.split(F.when(text.rlike(r"[\x09-\x0D]"), plain).otherwise(text), " "), "")


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line) of all lines with a word."""
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .filter(F.col("line").rlike(r"[^\x20\x09-\x0D]")))


def _rarity(docs: DataFrame) -> Column:
    """Array with the rarity of each group of words: a small number for few occurrences in the corpus."""
    words = _lines(docs).select(F.explode(_words(F.col("line"))).alias("word"))
    counts = dict(words.groupBy(F.xxhash64("word").bitwiseAND(F.lit(_GROUPS - 1))).count().collect())
    ranks = (min(int(4 * math.log2(counts.get(g, 0) + 1)), 127) for g in range(_GROUPS))
    # one text, as an expression for each number would take long to plan
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<tinyint>")


def _hashes(line: Column) -> Column:
    """Hashes of the distinct words of a line."""
    return F.array_distinct(F.transform(_words(line), lambda w: F.xxhash64(w)))


def _ordered(line: Column, rarity: Column) -> Column:
    """Hashes of the distinct words, those of the rarest first; the same order for every line."""
    def key(h):
        return F.shiftleft(rarity[h.bitwiseAND(F.lit(_GROUPS - 1))].cast("long"), 56).bitwiseOR(h.bitwiseAND(F.lit((1 << 56) - 1)))

    return F.sort_array(F.transform(_hashes(line), key))


def _odd_groups(keys: Column, half: int) -> Column:
    """64 bits: which of 64 groups, of one half of all words, hold an odd number of the set's words."""
    bits = [1 << i if i < 63 else -1 << 63 for i in range(64)]
    flips = F.array(*map(F.lit, [*bits, *[0] * 64] if half else [*[0] * 64, *bits])).cast("array<bigint>")
    return F.aggregate(keys, F.lit(0).cast("bigint"), lambda odd, k: odd.bitwiseXOR(flips[k.bitwiseAND(F.lit(127))]))


def _signature(line: Column, rarity: Column, similarity: float) -> Column:
    """A struct of the set's hash and size, the first words that decide whom it meets, and 128 bits on its words."""
    def parts(keys):
        n = F.size(keys)
        first = F.floor(n * F.lit(1 - similarity) + 1e-9).cast("int") + 1
        # sets of fewer words are only as similar as asked if they are equal
        meets = F.when(n >= similarity / (1 - similarity) - 1e-9, F.slice(keys, 1, first)).otherwise(F.slice(keys, 1, 0))
        short = F.transform(meets, lambda k: k.bitwiseAND(F.lit((1 << 31) - 1)).cast("int"))
        return F.struct(F.xxhash64(keys).alias("set"), n.alias("size"), short.alias("rare"), _odd_groups(keys, 0).alias("odd0"), _odd_groups(keys, 1).alias("odd1"))
    return let(_ordered(line, rarity), parts)


def _shared(similarity: float) -> Column:
    """How many words similar sets ``a`` and ``b`` share at least."""
    return F.ceil((F.col("a.size") + F.col("b.size")) * F.lit(similarity / (1 + similarity)) - 1e-9)


def _may_match(similarity: float) -> Column:
    """Whether entries ``a`` and ``b`` share a word, and sizes, places and bits leave their sets a chance to be similar."""
    # most entries of a word differ in size, so that comes first
    close = (F.col("a.size") >= F.col("b.size") * F.lit(similarity) - 1e-9) & (F.col("b.size") >= F.col("a.size") * F.lit(similarity) - 1e-9)
    # each word that only one set has changes one bit
    apart = F.bit_count(F.col("a.odd0").bitwiseXOR(F.col("b.odd0"))) + F.bit_count(F.col("a.odd1").bitwiseXOR(F.col("b.odd1")))
    reachable = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    return ((F.col("a.word") == F.col("b.word")) & close & (apart <= F.col("a.size") + F.col("b.size") - 2 * _shared(similarity))
            & (reachable >= _shared(similarity)))


def _met(sets: DataFrame, similarity: float) -> DataFrame:
    """The sets that share one of their first words with another set and may be similar to it."""
    entries = sets.select("set", "size", "odd0", "odd1", F.posexplode("rare").alias("at", "word"))
    return (entries.alias("a").join(entries.alias("b"), _may_match(similarity) & (F.col("a.set") != F.col("b.set")), "left_semi")
            .select("set").distinct())


def _resembling(entries: DataFrame, earlier: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """The sets among ``entries`` that resemble a set that comes first among ``earlier``."""
    pairs = (entries.alias("a").join(earlier.alias("b"), _may_match(similarity) & (F.col("b.first") < F.col("a.first")))
             .select(F.col("a.set").alias("set"), F.col("b.set").alias("before")).distinct())
    x, y = words.select("set", F.col("words").alias("own")), words.select(F.col("set").alias("before"), F.col("words").alias("theirs"))
    common = F.size(F.array_intersect("own", "theirs"))
    return (pairs.join(x, "set").join(y, "before")
            .filter(common >= F.lit(similarity) * (F.size("own") + F.size("theirs") - common) - 1e-9).select("set").distinct())


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, line_no) of every line with an earlier line at least as similar as asked.

    ``docs`` has doc_id and text, neither null.  Earlier is by doc_id, then by
    place in the document.
    """
    if not 0 < similarity < 1:
        raise ValueError("similarity must lie between 0 and 1")
    rarity = _rarity(docs)
    lines = stored(_lines(docs).select("doc_id", "line_no", F.explode(F.array(_signature(F.col("line"), rarity, similarity))).alias("s"))
                   .select("doc_id", "line_no", "s.set", "s.size", "s.rare", "s.odd0", "s.odd1"), "lines")
    # equal sets are compared once, by the first line that has them
    sets = stored(lines.groupBy("set").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), *[F.first(c).alias(c) for c in ("size", "rare", "odd0", "odd1")]), "line-sets")
    # stored by itself, so that its shuffle is gone before the sets are shuffled again
    met = stored(_met(sets, similarity), "met-sets")
    # only sets that met another go on, with their words from the first line that has them
    # (stored, so that Spark knows its size and need not shuffle the texts if it is small)
    wanted = stored(sets.join(met, "set").groupBy("first.doc_id").agg(F.collect_list(F.struct("set", "first", "size", "odd0", "odd1", "rare")).alias("wanted")), "met-lines")
    found = let(F.split("text", "\n"), lambda x: F.transform("wanted", lambda w: w.withField("words", _hashes(x[w["first"]["line_no"]]))))
    few = stored(docs.join(wanted, "doc_id").select(F.explode(found).alias("w")).select("w.*"), "line-words")
    entries = few.select("set", "first", "size", "odd0", "odd1", F.posexplode("rare").alias("at", "word"))
    # variants of one line all meet each other, but most resemble the earliest of them: comparing with that one settles them
    heads = entries.groupBy("word").agg(F.min(F.struct("first", "set", "size", "odd0", "odd1", "at")).alias("h")).select("word", "h.*")
    late = stored(_resembling(entries, heads, few, similarity), "late-lines")
    others = _resembling(entries.join(late, "set", "left_anti"), entries, few, similarity)
    late = late.union(others).withColumn("late", F.lit(True))
    judged = lines.select("doc_id", "line_no", "set").join(sets.select("set", "first").join(late, "set", "left"), "set")
    return judged.filter(F.col("late").isNotNull() | (F.struct("doc_id", "line_no") != F.col("first"))).select("doc_id", "line_no")


def _without_repeats(docs: DataFrame, similarity: float) -> DataFrame:
    """``docs`` with repeated lines taken from text, and their places in it as __gone (null: none)."""
    texts = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    gone = stored(repeated_lines(texts, similarity).groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("line_no").alias("__gone")), "repeated-lines")

    def rest(lines):
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__gone"))
        return F.array_join(F.transform(kept, lambda i: lines[i]), "\n")

    text = F.when(F.col("__gone").isNull(), F.col("text")).otherwise(let(F.split("text", "\n"), rest))
    return docs.join(gone, F.col("doc_id") == F.col("__id"), "left").withColumn("text", text)


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with each line removed from text that an earlier line resembles.

    Lines are judged on the texts as given; the first of similar lines stays, and
    so do lines without a word.  Rows that share a doc_id count as copies of one
    document.  A null text, and the text of a row without a doc_id, stay as they
    are.  The columns are those of ``docs``.
    """
    return _without_repeats(docs, similarity).select(*docs.columns)


def line_repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that resemble an earlier line, and how many it had and lost."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    removed = F.coalesce(F.size("__gone"), F.lit(0)).cast("long").alias("n_removed")
    return _without_repeats(docs, 0.8).select("doc_id", "n_lines", removed, "text")
