"""Quality rules learned as an ordered decision list.

Rules are conjunctions of thresholds on simple text statistics.  They are learned
by sequential covering: a rule is grown condition by condition on one part of the
labelled documents and pruned on the other, the documents it covers are set
aside, and the next rule is learned from the rest.  The list then becomes a
single conditional expression, so that judging a document takes no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import SPACES, let, stored

# Documents with a label that rules are learned from, at most.
LABELLED = 20_000
_WINDOW = 8


def _repeated(grams: Column) -> Column:
    """Words covered by windows whose hash occurs more than once in ``grams``."""
    def covered(sorted_):
        n = F.size(sorted_)
        left = F.concat(F.array(F.lit(None).cast("struct<h: bigint, i: bigint>")), F.slice(sorted_, 1, n - 1))
        right = F.slice(sorted_, 2, n)
        same = lambda x: (x["own"]["h"] == x["left"]["h"]) | (x["own"]["h"] == x["right"]["h"])
        rows = F.filter(F.arrays_zip(sorted_.alias("own"), left.alias("left"), right.alias("right")), lambda x: F.coalesce(same(x), F.lit(False)))
        return let(F.sort_array(F.transform(rows, lambda x: x["own"]["i"])), width)

    def width(at):
        pairs = F.arrays_zip(at.alias("at"), F.slice(at, 2, F.size(at)).alias("after"))
        return F.aggregate(pairs, F.lit(0).cast("bigint"), lambda n, x: n + F.least(F.coalesce(x["after"] - x["at"], F.lit(_WINDOW)), F.lit(_WINDOW)))

    numbered = F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.cast("bigint").alias("i")))
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0)).otherwise(let(F.sort_array(numbered), covered)).cast("bigint")


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text; a null text has no words and no lines.

    n_words and word_chars (characters in words), n_symbols (one of #*$%&|<>),
    n_lines with a word, n_dup_lines equal to an earlier one, and n_repeat_words
    in windows of eight words that occur twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    hashes = F.transform(F.filter(F.split(text, SPACES), lambda w: w != ""), lambda w: F.xxhash64(w))

    def counts(h):
        n = F.size(h)
        shifted = F.arrays_zip(*[(h if i == 0 else F.slice(h, i + 1, n)).alias(f"w{i}") for i in range(_WINDOW)])
        grams = F.transform(F.slice(shifted, 1, F.greatest(n - _WINDOW + 1, F.lit(0))), lambda x: F.xxhash64(x))
        return F.struct(n.cast("bigint").alias("n_words"), let(grams, _repeated).alias("n_repeat_words"))

    def line_counts(x):
        return F.struct(F.size(x).cast("bigint").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"))

    words, by_line = let(hashes, counts), let(lines, line_counts)
    without = lambda chars: F.length(F.translate(text, chars, "")).cast("bigint")
    return F.struct(words.alias("words"), by_line.alias("lines"), without(" \t\n\x0b\f\r").alias("word_chars"),
                    (F.length(text) - without("#*$%&|<>")).alias("n_symbols"))


def with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` and the statistics of their texts."""
    # as a generated row, so that filters on the statistics don't have them worked out again for each condition
    found = docs.select(*keep, F.explode(F.array(text_statistics(F.col("text")))).alias("__s"))
    return found.select(*keep, "__s.words.n_words", "__s.word_chars", "__s.n_symbols", "__s.lines.n_dup_lines",
                        "__s.words.n_repeat_words", "__s.lines.n_lines")


# What rules may test, as shares so that they mean the same for short and long texts.
_RATIOS = {
    "n_words": ("n_words", None), "word_length": ("word_chars", "n_words"), "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"), "repeated_words": ("n_repeat_words", "n_words"), "words_per_line": ("n_words", "n_lines"),
}


def feature(name: str) -> Column:
    top, bottom = _RATIOS[name]
    return F.col(top).cast("double") if bottom is None else F.coalesce(F.try_divide(F.col(top).cast("double"), F.col(bottom)), F.lit(0.0))


def base_failed() -> Column:
    """Too short, or mostly repeating itself."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``feature >= bound``, or ``feature < bound`` if not ``above``."""

    feature: str
    above: bool
    bound: float

    def column(self) -> Column:
        value = feature(self.feature)
        return value >= self.bound if self.above else value < self.bound


def _all(conditions) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c.column()
    return out


def _grow(rows: DataFrame, bounds: dict[str, list[float]], most: int) -> list[Condition]:
    """Add the condition that best separates rejected documents from the others, while that helps."""
    rule: list[Condition] = []
    options = [Condition(f, above, b) for f, bs in bounds.items() for b in bs for above in (True, False)]
    while len(rule) < most:
        covered = rows.filter(_all(rule))
        # one row per feature and interval between bounds, whatever the number of documents
        bins = covered.select("bad", F.explode(F.array(*[
            F.struct(F.lit(f).alias("f"), _interval(f, bs).alias("bin")) for f, bs in bounds.items()])).alias("x"))
        counts = {(r.f, r.bin): (r.bad, r.good) for r in bins.groupBy("x.f", "x.bin").agg(
            F.sum(F.col("bad").cast("int")).alias("bad"), F.sum((~F.col("bad")).cast("int")).alias("good")).collect()}
        total = [sum(v[i] for (f, _), v in counts.items() if f == next(iter(bounds))) for i in (0, 1)]
        if not total[0] or not total[1]:
            break

        def hits(c: Condition):
            at = bounds[c.feature].index(c.bound)
            return [sum(v[i] for (f, b), v in counts.items() if f == c.feature and (b > at) == c.above) for i in (0, 1)]

        def gain(c: Condition) -> float:
            bad, good = hits(c)
            return bad * ((bad + 1) / (bad + good + 2) - total[0] / (total[0] + total[1])) if bad >= 5 else 0.0
        best = max(options, key=gain, default=None)
        if best is None or gain(best) <= 0.01 * total[0]:
            break
        rule.append(best)
    return rule


def _interval(name: str, bounds: list[float]) -> Column:
    """How many of the ascending ``bounds`` the stored feature reaches."""
    return F.expr(f"size(filter(array({', '.join(f'{b!r}D' for b in bounds)}), b -> b <= f_{name}))")


def learn_rules(labelled: DataFrame, most_rules: int = 8, most_conditions: int = 3, precision: float = 0.9) -> list[list[Condition]]:
    """An ordered list of rules, each of which names documents to reject.

    ``labelled`` has the statistics of some documents, doc_id and quality (0:
    reject).  A rule is kept if at least ``precision`` of what it covers among
    the documents held back for pruning is to be rejected.
    """
    rows = stored(labelled.filter(~base_failed() & F.col("quality").isNotNull()).withColumn("bad", F.col("quality") == 0)
                  .select("*", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grow"), *[feature(f).alias(f"f_{f}") for f in _RATIOS]), "labelled")
    points = [i / 32 for i in range(1, 32)]
    # quantiles of the documents to reject, too, as these may be few
    found = rows.groupBy("bad").agg(*[F.percentile_approx(f"f_{f}", points, 1000).alias(f) for f in _RATIOS]).collect()
    bounds = {f: sorted({b for r in found for b in r[f]}) for f in _RATIOS}
    rules: list[list[Condition]] = []
    while found and len(rules) < most_rules:
        rule = _grow(rows.filter("grow"), bounds, most_conditions)
        if not rule:
            break
        # prune from the end, as far as the documents held back say
        held = rows.filter("not grow").agg(*[F.struct(F.count_if(_all(rule[:n]) & F.col("bad")).alias("bad"), F.count_if(_all(rule[:n])).alias("all")).alias(str(n))
                                             for n in range(1, len(rule) + 1)]).first()
        worth = lambda n: (2 * held[str(n)]["bad"] - held[str(n)]["all"]) / (held[str(n)]["all"] or 1)
        n = max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))
        if held[str(n)]["bad"] < max(precision * held[str(n)]["all"], 1):
            break
        rules.append(rule[:n])
        rows = rows.filter(~_all(rule[:n]))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """Number of the first rule that rejects a document: 0 for the basic limits, null if none does."""
    out = F.when(base_failed(), F.lit(0))
    for i, rule in enumerate(rules, 1):
        out = out.when(_all(rule), F.lit(i))
    return out


def rules_from_labels(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> list[list[Condition]]:
    """Learn rules from at most ``most`` labelled documents, taken in the order of a hash of their ids."""
    sample = (labels.filter("quality is not null and doc_id is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return learn_rules(with_statistics(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), ["doc_id", "quality"]))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that neither the basic limits nor the learned rules reject, with all their columns.

    A null text counts as empty and is rejected.  Without labels only the basic
    limits hold.
    """
    rules = rules_from_labels(docs, labels)
    judged = docs.select(F.struct("*").alias("doc"), "text")
    return with_statistics(judged, ["doc"]).filter(verdict(rules).isNull()).select("doc.*")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    rules = rules_from_labels(docs, read_table(spark, tables_dir, "labels"))
    rule = verdict(rules)
    return with_statistics(docs, ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), rule.isNull().alias("kept"), rule.alias("rule"))
