"""Toxicity scores from a learned lexicon, misspellings and context.

The lexicon holds words, and stems with many endings, that occur in texts
labelled toxic and hardly elsewhere.  It is kept as a trie.  A word that is not
in it is matched by a Levenshtein automaton, which walks the trie and keeps only
branches that can still end within one edit.  Matches are then read in context:
a term inside quotation marks counts apart from one used openly, and terms close
together count more.  A small logistic model turns these counts into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, ship_package
from .common import stored

# Labelled documents that the lexicon and the model are learned from, at most.
LABELLED = 20_000
_WORD = re.compile(r"\w+")
_QUOTES = re.compile('["“”„«»]')
_NEAR = 10
_REMEMBERED = 400_000
_PLAIN, _TERM, _STEM, _MISSPELT = range(4)


class Lexicon:
    """Terms in a trie; a stem, written with a final ``*``, also matches longer words."""

    def __init__(self, terms: list[str]):
        self.trie: dict = {}
        self.halves: set[tuple[bool, str]] = set()
        for term in terms:
            node = self.trie
            for c in term.rstrip("*"):
                node = node.setdefault(c, {})
            node[_STEM if term.endswith("*") else _TERM] = True
            if not term.endswith("*") and len(term) > 4:
                self.halves |= {(True, term[:len(term) // 2]), (False, term[len(term) // 2:])}
        self.lengths = sorted({len(h) for _, h in self.halves})

    def exact(self, word: str) -> int:
        node = self.trie
        for c in word:
            if _STEM in node:
                return _STEM
            if c not in node:
                return _PLAIN
            node = node[c]
        return _TERM if _TERM in node else _STEM if _STEM in node else _PLAIN

    def within_one_edit(self, word: str) -> bool:
        """Whether the automaton of ``word`` accepts a term of five letters or more.

        A state is how many letters of the word may have been read, with the edits
        spent; every letter of the trie moves all states at once.
        """
        todo = [(self.trie, frozenset({(0, 0), (1, 1)}), 0)]
        while todo:
            node, states, depth = todo.pop()
            if _TERM in node and depth > 4 and any(i + (1 - e) >= len(word) for i, e in states):
                return True
            for c, child in node.items():
                if not isinstance(c, str):
                    continue
                moved = set()
                for i, e in states:
                    if i < len(word) and word[i] == c:
                        moved.add((i + 1, e))
                    if e == 0:
                        moved |= {(i, 1), (i + 1, 1)}  # a letter too few in the word, or another one
                        if i + 1 < len(word) and word[i + 1] == c:
                            moved.add((i + 2, 1))  # a letter too many
                moved = frozenset((i, e) for i, e in moved if i <= len(word))
                if moved:
                    todo.append((child, moved, depth + 1))
        return False

    def kind(self, word: str) -> int:
        found = self.exact(word)
        if found or len(word) < 4:
            return found
        # one edit leaves the first or the second half of a term whole
        if any((True, word[:n]) in self.halves or (False, word[-n:]) in self.halves for n in self.lengths) and self.within_one_edit(word):
            return _MISSPELT
        return _PLAIN


class Reader:
    """Counts a text's matches in context; kinds of recent words are remembered."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.known = lexicon, {}

    def kind(self, word: str) -> int:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > _REMEMBERED:
                self.known.clear()
            found = self.known[word] = self.lexicon.kind(word)
        return found

    def features(self, text: str) -> list[float]:
        """Terms, stems and misspellings used openly, quoted matches, most matches close together, and their share."""
        text = text.lower()
        words = _WORD.findall(text)
        odd = {w for w in set(words) if self.kind(w)}
        if not odd:
            return [0.0] * 6
        quotes = [m.start() for m in _QUOTES.finditer(text)]
        counts, at = Counter(), []
        for n, m in enumerate(_WORD.finditer(text)):
            if m.group() in odd:
                before = np.searchsorted(quotes, m.start())
                quoted = before % 2 == 1 and before < len(quotes)
                counts["quoted" if quoted else self.kind(m.group())] += 1
                if not quoted:
                    at.append(n)
        close = np.searchsorted(at, np.array(at) + _NEAR, "right") - np.arange(len(at)) if at else np.zeros(1)
        return [math.log1p(x) for x in (counts[_TERM], counts[_STEM], counts[_MISSPELT], counts["quoted"], int(close.max()), 1000 * len(at) / len(words))]


def learn_terms(texts: DataFrame) -> list[str]:
    """Words and stems of texts that are toxic and hardly of others; ``texts`` has text and toxic."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0)))
    bad = texts.groupBy("toxic").count().collect()
    of = {r[0]: r[1] for r in bad}
    if not of.get(1) or not of.get(0):
        return []
    by_word = (texts.select("toxic", F.explode(words).alias("word")).filter(F.length("word") > 3).groupBy("word")
               .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    starts = F.transform(F.sequence(F.lit(4), F.least(F.length("word"), F.lit(10))), lambda n: F.substring(F.col("word"), F.lit(1), n))
    stems = (by_word.select(F.explode(F.concat(starts, F.array(F.concat("word", F.lit("$"))))).alias("stem"), "bad", "good")
             .groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    # at least ten times as common in toxic texts, and in one of a hundred of them
    telling = stems.filter((F.col("bad") >= max(5, of[1] / 100)) & (F.col("bad") / of[1] >= 10 * F.col("good") / of[0]))
    counts = {r.stem: r.bad for r in telling.orderBy(F.desc("bad"), "stem").collect()}
    children: dict[str, list[str]] = {}
    for s in counts:
        children.setdefault(s[:-1], []).append(s)
    terms = []
    for s in sorted(counts, key=lambda s: (-counts[s], s)):
        if s[:-1] in counts or s.endswith("$") and len(s) <= 11:
            continue
        # follow the one ending that nearly all of its texts have: a word, or else a stem
        while not s.endswith("$") and (most := max(children.get(s, []), key=counts.get, default=None)) and counts[most] >= 0.8 * counts[s]:
            s = most
        whole = next((c for c in counts if len(s) == 10 and c.endswith("$") and c.startswith(s) and counts[c] >= 0.8 * counts[s]), s)
        terms.append(whole[:-1] if whole.endswith("$") else s + "*")
    return list(dict.fromkeys(terms))


def _reading(terms: list[str], weights: list[float] | None, carried: int):
    def run(batches):
        reader = Reader(Lexicon(terms))
        for batch in batches:
            rows = np.array([reader.features(t.as_py() or "") for t in batch.column(carried)]).reshape(-1, 6)
            if weights is None:
                out = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), 6).cast(pa.list_(pa.float64()))
            else:
                out = pa.array(1 / (1 + np.exp(-np.clip(rows @ np.array(weights[1:]) + weights[0], -30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:carried], out], [*batch.schema.names[:carried], "x"])
    return run


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> list[float]:
    """Intercept and weights by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        penalty = np.r_[1e-3, np.full(len(w) - 1, ridge)]
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
    return w.tolist()


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> tuple[list[str], list[float]]:
    """(terms, weights) from at most ``most`` labelled documents, taken in the order of a hash of their ids.

    Two thirds of them give the lexicon and the others the weights, so that terms
    are weighed by texts they weren't picked from.
    """
    ship_package(docs.sparkSession)
    sample = (labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id"), "toxic-labelled")
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3))
    terms = learn_terms(texts.filter(part > 0))
    seen = texts.filter(part == 0).select("toxic", "text").mapInArrow(_reading(terms, None, 1), "toxic int, x array<double>").collect()
    if not seen:
        return terms, [0.0] * 7
    return terms, fit_logistic(np.array([r.x for r in seen]), np.array([r.toxic for r in seen], float))


def score_toxicity(docs: DataFrame, model: tuple[list[str], list[float]]) -> DataFrame:
    """(doc_id, score) of every document; a null text scores as an empty one, and other columns are ignored."""
    ship_package(docs.sparkSession)
    return (docs.select("doc_id", "text").mapInArrow(_reading(*model, 1), f"doc_id {dict(docs.dtypes)['doc_id']}, x double")
            .select("doc_id", F.col("x").alias("score")))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept from learning, to measure the scores."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of those not held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
