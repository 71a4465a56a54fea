"""The main text of web pages, without what surrounds it.

Text that a host repeats is found by a suffix array: the words of all its pages are
put in a row, places that share their next words become neighbours, and runs of words
that distinct pages share may be menus, notices or the like.  Markup then checks them:
the text of an <article> or <main> element is what a page is about, so it stays whole,
and runs that it holds are not taken from other pages either.  All other runs are removed.
Menus, forms, adverts and the like that name themselves are left out from the start.

Pages of one host are dealt into shards of bounded size, each with a suffix array
of its own; what shards of one host share is found by the hashes of their windows.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, ship_package
from .common import stored
from .repeats import Hashes, merged, mixed, word_codes

# Elements whose text is never main text.
_APART = frozenset("head title script style noscript template svg math canvas iframe object audio video nav header footer aside form "
                   "button select textarea input dialog menu".split())
# Words in an element's class or id, and roles, that say the same.
_NAMED = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert "
                   "popup modal overlay newsletter subscribe signup login share sharing social comment comments disqus replies related recommended "
                   "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead toolbar search skip pagination pager".split())
_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
_MAIN = frozenset(("article", "main"))
# Elements that run on within a line; all others part blocks of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
                    "strong sub sup time tt u var wbr br".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NAME = re.compile(r"[A-Za-z]+")

# Words of a host's pages that share a suffix array.
_SHARD_WORDS = 1 << 19


class _Page(HTMLParser):
    """Blocks of text inside the main element, and outside of it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.main, self.open = [], []
        self.path: list[tuple[str, bool, int]] = []  # open elements: name, whether they stand apart, main elements around
        self.block: list[str] = []

    def _end_block(self):
        text = " ".join("".join(self.block).split())
        if text:
            (self.main if self.path and self.path[-1][2] else self.open).append(text)
        self.block = []

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.block.append(" ")
        if tag not in _INLINE:
            self._end_block()
        if tag in _EMPTY:
            return
        if tag == "p" and self.path and self.path[-1][0] == "p":  # one paragraph ends where the next begins
            self.path.pop()
        _, apart, main = self.path[-1] if self.path else ("", False, 0)
        given = {k: v or "" for k, v in attrs}
        is_main = tag in _MAIN or given.get("role") == "main"
        if is_main:
            apart = apart or tag == "article" and any(name == "article" for name, _, _ in self.path)  # a comment on the article around it
        elif tag not in ("html", "body"):
            names = _NAME.findall(f"{given.get('class', '')} {given.get('id', '')}".lower())
            named = "hidden" in given or given.get("role") in _ROLES or not _NAMED.isdisjoint(names)
            if (tag in _APART or named) and not apart:
                self._end_block()
                apart = True
        self.path.append((tag, apart, main + is_main))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # only empty elements end where they begin

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self._end_block()
        for at in range(len(self.path) - 1, -1, -1):
            if self.path[at][0] == tag:
                del self.path[at:]
                return
            if tag in _INLINE and self.path[at][0] not in _INLINE:
                return

    def handle_data(self, data):
        if not (self.path and self.path[-1][1]):
            self.block.append(data)


def page_blocks(html: str) -> tuple[list[str], bool]:
    """A page's blocks of text, and whether its markup tells that they are its main text."""
    page = _Page()
    page.feed(html)
    page.close()
    page._end_block()
    return (page.main, True) if page.main else (page.open, False)


def _parsed(batches):
    for batch in batches:
        pages = [page_blocks(h.as_py() or "") for h in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(["\n".join(blocks) for blocks, _ in pages], pa.string()),
                                          pa.array([sure or not blocks for blocks, sure in pages], pa.bool_())], ["page_id", "url", "text", "sure"])


def suffix_array(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of their next ``length`` words, and a number for each place, equal where these words are."""
    name, width = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while width < length:
        step = min(width, length - width)
        ahead = np.zeros(len(name), np.int64)
        ahead[:max(len(name) - step, 0)] = name[step:] + 1
        name, width = np.unique(name * (len(name) + 1) + ahead, return_inverse=True)[1].astype(np.int64), width + step
    return np.argsort(name, kind="stable"), name


def shard_windows(texts: list[str], length: int, wanted=None):
    """Windows of ``length`` words of some pages: (hash, least and largest digest of the texts that hold it, [(text, place)]).

    ``wanted`` chooses among them: it takes the text of each place, where each window's
    places begin, and the windows' least and largest digests.
    """
    codes = [word_codes(t.encode()) for t in texts]
    words, sizes = np.concatenate(codes), np.array([len(c) for c in codes])
    if not len(words):
        return
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(words)) - (np.cumsum(sizes) - sizes)[owner]
    order, name = suffix_array(words, length)
    order = order[place[order] + length <= sizes[owner[order]]]
    if not len(order):
        return
    digest = np.array([xxhash.xxh3_64_intdigest(t) >> 1 for t in texts], np.int64)[owner[order]]
    heads = np.flatnonzero(np.diff(name[order], prepend=-1))
    ends, least, most = np.append(heads[1:], len(order)), np.minimum.reduceat(digest, heads), np.maximum.reduceat(digest, heads)
    if wanted:
        chosen = wanted(owner[order], heads, least, most)
        heads, ends, least, most = heads[chosen], ends[chosen], least[chosen], most[chosen]
        if not len(heads):
            return
    hashes = mixed(Hashes(words).of(order[heads], order[heads] + length)).view(np.int64)
    yield from zip(hashes.tolist(), least.tolist(), most.tolist(),
                   (list(zip(owner[order[s:e]].tolist(), place[order[s:e]].tolist())) for s, e in zip(heads, ends)))


_WINDOWS = "host string, window long, least long, most long, held boolean, places array<struct<row: long, at: long>>"


def _windows(length: int):
    def run(table):
        rows, host, alone = table.column("row").to_pylist(), table.column("host")[0].as_py(), table.column("shards")[0].as_py() == 1
        sure, checked = np.array(table.column("sure").to_pylist(), bool), table.column("all_sure")[0].as_py()

        def removable(owner, heads, least, most):
            """Windows that settle what goes from a page or stays, or that other shards must know to tell."""
            if checked:  # every page of the host marks its main text
                return np.zeros(len(heads), bool)
            if not alone:
                return np.ones(len(heads), bool)
            return np.logical_or.reduceat(~sure[owner], heads) & (np.logical_or.reduceat(sure[owner], heads) | (least < most))

        out = [(host, h, least, most, any(sure[i] for i, _ in places), [{"row": rows[i], "at": at} for i, at in places if not sure[i]])
               for h, least, most, places in shard_windows(table.column("text").to_pylist(), length, removable)]
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.struct([("row", pa.int64()), ("at", pa.int64())])))
        columns = zip(*out) if out else [[]] * 6
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["host", "window", "least", "most", "held", "places"])
    return run


def _unique(length: int):
    def run(batches):
        for batch in batches:
            texts = []
            for text, at, held in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
                if not at:
                    texts.append(text)
                    continue
                gone = np.zeros(len(text.split()) + 1, bool)
                for places, away in ((at, True), (held, False)):
                    for s, e in merged((a, a + length) for a in places):
                        gone[s:e] = away
                left, n = [], 0
                for block in text.split("\n"):
                    words = block.split()
                    left.append(" ".join(w for w, g in zip(words, gone[n:n + len(words)]) if not g))
                    n += len(words)
                texts.append("\n".join(filter(None, left)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])
    return run


def without_host_repeats(pages: DataFrame, length: int = 8) -> DataFrame:
    """(page_id, url, text) without the runs of ``length`` words or more that different texts of the same host share.

    ``pages`` has these columns and sure, whether markup tells that the text is main text.
    Such text stays, on all pages of the host.  ``pages`` is worked out several times, which
    takes less disk than to store it.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    # equal texts of a host lose the same runs, so they may share a number
    pages = pages.withColumn("row", F.xxhash64(host, "text", "sure"))
    sized = pages.select("page_id", "row", "text", "sure", host.alias("host"), F.size(F.split("text", r"\s")).alias("words"))
    crowded = (sized.groupBy("host").agg(F.ceil(F.sum("words") / _SHARD_WORDS).cast("int").alias("shards"), F.bool_and("sure").alias("all_sure"))
               .filter("shards > 1"))
    dealt = (sized.join(F.broadcast(crowded), "host", "left")  # at most one row for each shard's worth of words
             .withColumns({"shards": F.coalesce("shards", F.lit(1)), "all_sure": F.coalesce("all_sure", F.lit(False))})
             .withColumn("shard", F.pmod(F.xxhash64("page_id", "row"), F.col("shards"))).drop("page_id", "words"))
    windows = stored(dealt.groupBy("host", "shard").applyInArrow(_windows(length), _WINDOWS), "host-windows")
    shared = windows.groupBy("host", "window").agg(F.min("least").alias("a"), F.max("most").alias("b"), F.bool_or("held").alias("held")).filter("a < b or held")
    spans = (windows.drop("held").join(shared, ["host", "window"]).select("held", F.explode("places").alias("p")).groupBy("p.row")
             .agg(F.collect_list(F.when(~F.col("held"), F.col("p.at"))).alias("at"), F.collect_list(F.when(F.col("held"), F.col("p.at"))).alias("held")))
    return pages.join(spans, "row", "left").select("page_id", "url", "text", "at", "held").mapInArrow(_unique(length), "page_id long, url string, text string")


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url and text, its blocks joined by line breaks.

    ``pages`` has page_id, url and html.  Character references are decoded, white
    space in a block becomes one space, and blocks without text are left out.  A page
    without main text, or with a null html, has an empty one.  Repeated rows are
    returned as often as they occur, and copies of a page don't count as different
    pages; pages without a url form a host of their own.  Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    parsed = (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
              .mapInArrow(_parsed, "page_id long, url string, text string, sure boolean"))
    return without_host_repeats(parsed)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages and its length in characters."""
    return main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
