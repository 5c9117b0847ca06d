"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

import numpy as np

from tillsight.llm import spelling_variants as V


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_groups(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None
    out = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return sorted(out)


def made_up_counts():
    """Invented words and misspellings of them, with very frequent and very long ones, and chains of forms."""
    rng = random.Random(2)
    words = {"".join(rng.choice("aeiotrnsé") for _ in range(rng.randrange(6, 9))) for _ in range(150)}
    for w in sorted(words):
        for _ in range(4):
            i = rng.randrange(len(w) + 1)
            words.add(w[:i] + rng.choice(["", "x", "ÿ", "e"]) + w[i + rng.randrange(2):])
    counts = {w: 5 * rng.randrange(1, 60) for w in words if len(w) > 3}
    chain = ["chained", "chained", "chainedd", "chaineddd", "chainedddd"]
    counts |= {w: 10 * 6**i for i, w in enumerate(chain)}
    long = "longword" * 2000
    return counts | {long: 5, long + "s": 50, "\U0001F600grins": 7, "\U0001F600grin": 70}


def test_equals_a_comparison_of_all_words(spark):
    counts = made_up_counts()
    table = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long").selectExpr("*", "'x' as id", "1 as root")
    assert sorted(tuple(r) for r in V.variant_groups(table).collect()) == plain_groups(counts)


def test_neighbourhood_holds_every_edit():
    words = np.array([[ord(c) for c in "abcabd"]])
    own, near = V.keys_and_neighbours(words)
    for other in ("abcabd", "bcabd", "abcab", "abcxabd", "abcabdz", "zabcabd", "abzabd", "ébcabd"):
        assert V.keys_and_neighbours(np.array([[ord(c) for c in other]]))[0][0] in near[0]
    assert near.shape[1] == 1 + 6 + 6 * V.SYMBOLS + 7 * V.SYMBOLS


def test_words_of_odd_texts(spark, monkeypatch):
    texts = ["Éclair éclair ECLAIR straße", None, "", "naïve×naïve÷ words-words_words2words", "words " * 50, "x" * 30, "Ābcdef bcdef"]
    runs = Counter("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {tuple(r) for r in V.word_counts(docs, 5, 2).collect()} == {(w, n) for w, n in runs.items() if len(w) > 4 and n > 1}
    monkeypatch.setattr(V, "TEXT_RUN", 10)
    assert "".join(V._parts(texts[3] * 9)) == texts[3] * 9 and all(V.GAP.match(p[-1]) for p in list(V._parts(texts[3] * 9))[:-1])


def test_no_words(spark):
    assert V.variant_groups(V.word_counts(spark.createDataFrame([], "text string"))).collect() == []
