"""Misspellings against plain edit distance, and scores on texts held back."""

import random

from sheetmill.llm.toxicity import Lexicon, Reader, learn_toxicity, score_toxicity

# Invented insults, made up for these tests.
TERMS = ["grobnik", "flarzen", "spudwick"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspellings_match_edit_distance():
    lexicon, r = Lexicon([*TERMS, "abcde", "scum"]), random.Random(1)
    for _ in range(4000):
        word = list(r.choice([*TERMS, "abcde", "scum"]))
        for _ in range(r.randint(0, 3)):
            i = r.randrange(len(word) + 1)
            word[i:i + r.randint(0, 1)] = r.choice(["", "a", "b", "k"])
        word = "".join(word)
        if len(word) < 4 or word in (*TERMS, "abcde", "scum"):
            continue
        near = any(distance(word, t) <= 1 for t in [*TERMS, "abcde"])
        assert (lexicon.kind(word) > 0) == near, word


def test_stems_match_longer_words_and_quotes_count_apart():
    reader = Reader(Lexicon(["grobnik", "flar*"]))
    assert reader.features("a flarish flar fla")[1] > reader.features("a flar fla")[1] > 0
    quoted, open_ = reader.features('he said "you grobnik" and left'), reader.features("he said you grobnik and left")
    assert quoted[3] > 0 == quoted[0] and open_[0] > 0 == open_[3]
    assert reader.features("") == [0.0] * 6


def test_scores_tell_toxic_texts_apart(spark):
    r = random.Random(2)
    word = lambda: "".join(r.choices("abcdefghi", k=r.randint(2, 9)))
    rows = []
    for i in range(900):
        words = [word() for _ in range(r.randint(5, 60))]
        if i % 4 == 0:
            words += [r.choice(TERMS) for _ in range(3)]
            r.shuffle(words)
        rows.append((i, " ".join(words), "x", int(i % 4 == 0)))
    docs = spark.createDataFrame([x[:3] for x in rows] + [(5000, None, "x"), (5001, "such a grobnick you spudwik grobniik", "x")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, t) for i, _, _, t in rows if i % 3] + [(9999, None)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    assert sorted(model[0]) == sorted(TERMS)
    scores = dict(score_toxicity(docs, model).collect())
    assert len(scores) == 902 and all((scores[i] >= .7) == bool(t) for i, _, _, t in rows)
    assert scores[5000] < .5
    none = learn_toxicity(docs, labels.limit(0))
    assert score_toxicity(docs.limit(0), none).count() == 0 and score_toxicity(docs, none).count() == 902
