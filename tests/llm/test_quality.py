"""Text statistics against brute force, and rules that find planted junk."""

import random
import re
from collections import Counter

from sheetmill.llm.quality import good_documents, learn_rules, verdict, with_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_brute_force(spark):
    r = random.Random(4)
    texts = [None, "", " \n\t", "one", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 40, "é ñ \U0001f600|<> b\r\nb\r\n\n b"]
    for _ in range(150):
        line = " ".join(r.choices(["a", "b", "#c", "ñd", "ee|"], k=r.randint(1, 12)))
        texts.append("".join(r.choice([line, "a b a ", "word "]) + r.choice(["\n", " ", "  ", "\n\n"]) for _ in range(r.randint(0, 30))))
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {x[0]: tuple(x)[1:6] for x in with_statistics(rows, ["doc_id"]).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def corpus():
    """Made-up documents: sentences, and lists of symbols that are to be rejected."""
    r = random.Random(6)
    word = lambda: "".join(r.choices("abcdefgh", k=r.randint(2, 9)))
    return [(i, " ".join(word() + ("%%%" if i % 5 == 0 else "") for _ in range(r.randint(30, 80))), int(i % 5 > 0)) for i in range(600)]


def test_rules_find_what_labels_reject(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "kept") for i, t, _ in rows] + [(900, None, "x"), (901, "short", "x")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 2] + [(i, q) for i, _, q in rows if i % 20 == 0] + [(7, None), (1, 1)], "doc_id long, quality int")
    good = good_documents(docs, labels)
    assert good.columns == docs.columns
    assert sorted(r.doc_id for r in good.collect()) == [i for i, _, q in rows if q]
    assert good_documents(docs, labels.limit(0)).count() == len(rows)
    assert good_documents(docs.limit(0), labels).count() == 0


def test_labels_without_a_pattern_give_no_rule(spark):
    rows = [(i, t, i * 7 % 3 % 2) for i, t, q in corpus() if q]
    assert learn_rules(with_statistics(spark.createDataFrame(rows, "doc_id long, text string, quality int"), ["doc_id", "quality"])) == []
    assert verdict([]) is not None
