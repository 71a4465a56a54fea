"""Removal of word passages that earlier documents hold.

Reference passages are kept as suffix automata, one for each shard of them.
Passages are streamed through their shard's automaton, which gives at every word
the longest match that ends there and the first document that has it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .repeats import byte_texts, merged, repeated_spans, with_spans


class SuffixAutomaton:
    """All substrings of some word sequences, each with the smallest document that has it."""

    def __init__(self):
        self.step: list[dict] = [{}]
        self.link, self.size, self.doc = [-1], [0], [1 << 63]

    def _state(self, step, link, size, doc) -> int:
        self.step.append(step)
        self.link.append(link)
        self.size.append(size)
        self.doc.append(doc)
        return len(self.size) - 1

    def add(self, words, doc: int) -> None:
        step, link, size = self.step, self.link, self.size
        last = 0
        for w in words:
            q = step[last].get(w)
            if q is not None and size[q] == size[last] + 1:  # an earlier sequence has this very prefix
                last = q
                self.doc[q] = min(self.doc[q], doc)
                continue
            new = None if q is not None else self._state({}, 0, size[last] + 1, doc)
            p = last
            while p >= 0 and w not in step[p]:
                step[p][w] = new
                p = link[p]
            if p >= 0:
                q = step[p][w]
                if size[q] != size[p] + 1:
                    copy = self._state(dict(step[q]), link[q], size[p] + 1, self.doc[q])
                    link[q] = copy
                    while p >= 0 and step[p].get(w) == q:
                        step[p][w] = copy
                        p = link[p]
                    q = copy
                if new is None:
                    new = q
                    self.doc[q] = min(self.doc[q], doc)
                else:
                    link[new] = q
            last = new

    def close(self) -> None:
        """Pass each state's first document on to its suffixes."""
        for v in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            if self.doc[v] < self.doc[self.link[v]]:
                self.doc[self.link[v]] = self.doc[v]

    def matches(self, words, length: int):
        """(end, first document) of every match of ``length`` words."""
        v, held = 0, 0
        for end, w in enumerate(words, 1):
            while v and w not in self.step[v]:
                v = self.link[v]
                held = self.size[v]
            if w in self.step[v]:
                v, held = self.step[v][w], held + 1
            while self.size[self.link[v]] >= length:
                v = self.link[v]
                held = self.size[v]
            if held >= length:
                yield end, self.doc[v]


def shared_words(docs: list[int], firsts: list[int], contents: list[bytes], window: int) -> list[tuple[int, int, int]]:
    """(passage, first, last) spans of windows that documents with smaller ids among the passages hold."""
    passages = [np.frombuffer(c, np.uint64).tolist() for c in contents]
    automaton = SuffixAutomaton()
    for words, doc in zip(passages, docs):
        automaton.add(words, doc)
    automaton.close()
    return [(i, first + s, first + e) for i, (words, doc, first) in enumerate(zip(passages, docs, firsts))
            for s, e in merged((end - window, end) for end, holder in automaton.matches(words, window) if holder < doc)]


def _strip(batches):
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words = text.split()  # bytes part at the ASCII spaces only
            cuts = [(s, min(e, len(words))) for s, e in merged((x["first"], x["last"]) for x in spans or ()) if s < len(words)]
            edges = [0, *(x for c in cuts for x in c), len(words)]
            kept = [w for s, e in zip(edges[::2], edges[1::2]) for w in words[s:e]]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode(), [{"first": s, "last": e} for s, e in cuts]))
        n, gone, kept, cuts = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string()),
             pa.array(cuts, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))],
            ["doc_id", "n_words", "n_removed", "text", "removed"])


def remove_repeated_passages(docs: DataFrame, length: int = 13, core: int = 6) -> DataFrame:
    """Each document without the words of ``length``-word passages that smaller doc_ids have.

    Returns doc_id, n_words, n_removed, text (the kept words, joined by a space)
    and removed (runs of words from ``first`` up to but not including ``last``).
    Passages are judged on the texts as given.  Rows that share a doc_id count as
    copies of one document; a null text has no words; a row without a doc_id
    keeps all words.  Columns of ``docs`` other than doc_id and text are ignored.
    """
    texts = byte_texts(docs)
    spans = repeated_spans(texts.filter("doc_id is not null"), "words", length, core, shared_words, same_document=False)
    return (with_spans(texts, spans)
            .mapInArrow(_strip, "doc_id long, n_words long, n_removed long, text string, removed array<struct<first: long, last: long>>"))


def passage_repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of 13-word passages known from earlier documents each document loses."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
