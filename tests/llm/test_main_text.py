"""Main text of pages that are made up for these tests."""

import re

from sheetmill.llm import main_text as main


def texts(spark, pages):
    frame = spark.createDataFrame([(*p, "x", 1) for p in pages], "page_id long, url string, html string, text string, row int").repartition(3)
    return sorted((r.page_id if r.page_id is not None else -1, r.text) for r in main.main_text(frame).collect())


def test_article_without_its_surroundings(spark):
    page = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p><article>no</article>";</script></head><body class="has-sidebar">
      <nav><ul><li><a href="/x">No</a></ul></nav><!-- <article>no</article> --><div class="top-ad">No</div>
      <article><h1>A &amp; B</h1><p><b>One
        two<br>three<p>fo<i>u</i>r &lt;b&gt; &#233;<div class="share">no</div><form>no <p>no</form><p></p>five<aside>no</aside>
      <section id="comments"><p>no</p></section><article><p>no comment</p></article><style>p{}</style></p>six</article>
      <p>no</p><footer>&copy; no</footer>"""
    want = "A & B\nOne two three\nfour <b> é\nfive\nsix"
    assert main.page_blocks(page) == (want.split("\n"), True)
    long = "<main>" + "<p>very long" * 300_000
    pages = [(1, "http://a/1", page), (1, "http://a/1", page), (2, None, None), (3, "http://a/2", ""), (None, "http://a/3", "<main>x"), (4, "http://a/4", long)]
    assert texts(spark, pages) == [(-1, "x"), (1, want), (1, want), (2, ""), (3, ""), (4, "\n".join(["very long"] * 300_000))]


def test_host_repeats_are_removed_where_markup_is_silent(spark, monkeypatch):
    menu = "home news sport weather travel money and much more"
    own = [" ".join(f"word{i}x{j}" for j in range(30)) for i in range(40)]
    pages = [(i, f"http://Host{i % 2}/{i}", f"<div>{menu}</div><div>{own[i]}</div><div>short</div>") for i in range(40)]
    pages += [(100, "http://alone/1", f"<p>{menu}</p>"), (101, "http://alone/1", f"<p>{menu}</p>"), (102, None, menu)]
    want = [(i, f"{own[i]}\nshort") for i in range(40)] + [(i, menu) for i in (100, 101, 102)]
    for words in (1 << 19, 100):  # the smaller bound deals a host into many shards
        monkeypatch.setattr(main, "_SHARD_WORDS", words)
        assert texts(spark, pages) == want
    assert texts(spark, pages[:0]) == []


def test_windows_of_a_shard_match_a_plain_count():
    pages = ["a b c d e a b c", "x a b c", "", "a b", "b c d e f"]
    want = {}
    for i, text in enumerate(pages):
        words = re.findall(r"\S+", text)
        for at in range(len(words) - 2):
            want.setdefault(tuple(words[at:at + 3]), []).append((i, at))
    got = list(main.shard_windows(pages, 3))
    assert sorted(sorted(places) for *_, places in got) == sorted(want.values())
    assert {len({i for i, _ in places}) > 1 for _, least, most, places in got if least < most} == {True}


def test_repeats_are_checked_against_marked_text_of_the_host(spark, monkeypatch):
    menu, quote = "home news sport weather travel money and much more", "a passage that an article and two other pages quote"
    pages = [(1, "http://a/1", f"<article>{quote}</article>"), (2, "http://a/2", f"<div>{menu}</div><p>{quote}<p>two"),
             (3, "http://a/3", f"<div>{menu}</div><p>{quote}<p>three"), (4, "http://a/4", f"<main>{quote}<p>four</main>")]
    for words in (1 << 19, 10):
        monkeypatch.setattr(main, "_SHARD_WORDS", words)
        assert texts(spark, pages) == [(1, quote), (2, f"{quote}\ntwo"), (3, f"{quote}\nthree"), (4, f"{quote}\nfour")]


def test_texts_are_not_stored_and_copies_lose_the_same_runs(spark, monkeypatch):
    columns, store = [], main.stored
    monkeypatch.setattr(main, "stored", lambda df, name: columns.extend(df.columns) or store(df, name))
    menu = "home news sport weather travel money and much more"
    pages = [(i, f"http://a/{i}", f"<div>{menu}</div><p>{own}") for i, own in enumerate(("one", "one", "two"))]
    assert texts(spark, pages) == [(0, "one"), (1, "one"), (2, "two")]
    assert columns and "text" not in columns
