"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from tillsight.llm import collocations as C


def plain(rows, count, least):
    """The same listing, from all phrases of one to three words."""
    seen = {}
    for lang, text in rows:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    seen.setdefault(lang or "und", Counter())[tuple(words[i:i + size])] += 1
    out = []
    for lang, f in seen.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        found = []
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            if any(len(q) == 3 and p in (q[:2], q[1:]) and n >= least and 100 * n >= 50 * a for q, n in f.items()) and len(p) == 2:
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:count], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total, -score))
    return sorted(out)


def made_up_texts():
    """Invented texts of few words, with fixed phrases, odd rows and repeats."""
    rng = random.Random(5)
    words = ["la", "Le", "un", "Éa", "éa", "ok", "to", "go", "x-y", "$", "na na"]
    rows = []
    for lang in ("en", "fr", None, "und"):
        for _ in range(60):
            parts = [rng.choice(words + ["new york city", "san jose", "ice  cream"]) + rng.choice([" ", " ", "\t", ", ", ".", "\n"])
                     for _ in range(rng.randrange(40))]
            rows.append((lang, "".join(parts)))
    return rows + rows[:20] + [("en", None), ("de", ""), ("de", " . "), (None, None), ("it", "solo due volte " * 12)]


@pytest.mark.parametrize("count", [3, 12, 500])
def test_equals_a_count_of_all_phrases(spark, count, monkeypatch):
    monkeypatch.setattr(C, "DEPTHS", (1, 2))
    rows = made_up_texts()
    docs = spark.createDataFrame([(lang, text, "other") for lang, text in rows], "lang string, text string, phrase string").repartition(5)
    got = sorted(tuple(r) for r in C.collocations(docs, count, 4).collect())
    assert got == plain(rows, count, 4)


def test_phrases_that_share_marks_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(C, "MARKS", 8)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in C.collocations(docs, 20, 4).collect()) == plain(rows, 20, 4)


def test_long_texts_are_cut_where_phrases_end(monkeypatch):
    monkeypatch.setattr(C, "RUN_BYTES", 50)
    pieces = list(C._runs(["One two. three\tfour " * 20]))
    assert all(p.endswith(C.BREAK) for p in pieces[:-1]) and len(pieces) > 5
    assert b"".join(pieces) == b"one two\xff three four " * 20 + C.BREAK


def test_no_documents(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
