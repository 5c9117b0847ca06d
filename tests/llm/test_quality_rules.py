"""Line rules and text counts against plain Python."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillsight.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def counts(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    rows = quality_rules.clean_lines(docs).collect()
    return {r["doc_id"]: r for r in rows}


def same(spark, texts):
    got = counts(spark, texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_counts(text), text


def test_counts_of_odd_texts(spark):
    same(spark, [None, "", "\n\n", "a", "a b", "a a a a a", "x y z x y z", "a b c d a b c e a b c", "\x1c\x85 word", "l\nl\nl \n\nm|#",
                 "é ü " * 20_000, "a\tb\x0bc\rd\na\tb\x0bc"])


@settings(max_examples=5, deadline=None)
@given(texts=st.lists(st.text("ab \n#é", max_size=40), min_size=40, max_size=40))
def test_counts_of_generated_texts(spark, texts):
    same(spark, texts)


def test_verdicts(spark):
    prose = ("The clerk opened the shop at nine, as on every morning.\nTwo crates of apples stood by the door.\n"
             "Nobody had ordered them, so she asked the driver.\nHe shrugged and showed her a crumpled delivery note.\n"
             "It named a street on the far side of town!\nThey laughed, and he carried everything back to his van.\n"
             "By noon the story had reached the baker next door.")
    menu = "Home | Products | Prices | Contact"
    texts = [prose, f"{menu}\n{prose}", "\n".join([menu + str(i) for i in range(30)]), "THE SALE ENDS TODAY AT NOON. " * 2 + prose.upper(),
             "too short", None]
    got = counts(spark, texts)
    assert [got[i]["kept"] for i in range(6)] == [True, True, False, False, False, False]
    assert got[1]["clean_text"] == prose
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality_rules.clean_lines(docs.where(F.lit(False))).count() == 0


def test_a_long_line_is_not_lost_for_a_few_signs_or_one_phrase(spark):
    part = "".join(f"On day {i} the clerk sold {i * 7} apples and noted it, as always. " for i in range(40))
    article = f"{part}· {part}THE UNITED STATES OF AMERICA bought most. {part}• {part}· {part}"
    menu = " | ".join(f"Section {i}" for i in range(60))
    got = counts(spark, [article, f"{article}\n{menu}\n{part.upper()}"])
    assert got[0]["lost_share"] == 0 and got[0]["clean_text"] == article
    assert got[1]["clean_text"] == article


def test_repeats_where_all_hashes_agree(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "window_hash", lambda words, start, width: F.lit(7).cast("long"))
    same(spark, ["a b c x a b c", "a b c d e f g h", "a a b a b a a b b a b a", "a b c y a b d y a b c y a b d", "a b", None])
