"""Certain spans against plain regular expressions.  All addresses and numbers are made up for the tests."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillsight.llm import personal_data


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else 2 * int(c) - 9 * (int(c) > 4) for i, c in enumerate(reversed(digits))) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(x) <= 255 for x in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 13 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15),
}


def plain_spans(text):
    return [(kind, *m.span()) for kind, (form, valid) in RULES.items() for m in re.finditer(form, text or "")
            if valid(m[0], re.sub("[^0-9]", "", m[0]))]


def same(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    text = F.coalesce("text", F.lit(""))
    found = F.concat(*[F.transform(personal_data.certain_spans(text, k), lambda s: F.struct("doc_id", s["start"], s["end"])) for k in RULES])
    sizes = [F.size(personal_data.certain_spans(text, k)) for k in RULES]
    for row in docs.select("doc_id", found.alias("found"), F.array(*sizes).alias("sizes")).collect():
        kinds = [k for k, n in zip(RULES, row["sizes"]) for _ in range(n)]
        assert [(k, s[1], s[2]) for k, s in zip(kinds, row["found"])] == plain_spans(texts[row["doc_id"]]), texts[row["doc_id"]]


def test_certain_spans_of_odd_texts(spark):
    same(spark, [None, "", "é🙂 a.b@c.example, x@y", "a@b.c_d@e.f@g.h", "1.2.3.4.5.6.7.8 and 1.2.3.256 and 001.02.3.4",
                 "10.0.0.1, 0.0.0.0, 000.0255.00.100 and 0256.0.0.1", "4111 1111 1111 1111",
                 "4111-1111-1111-1112 4111111111111111", "+1 (212) 555-0100.", "+49 30 1234567890123456", "++12(((((3", "1" * 50_000,
                 "a" * 50_000, "mail m@n.example " * 3000, "+1 212 555 0100" * 3])


@settings(max_examples=5, deadline=None)
@given(texts=st.lists(st.text("a1.@+- 0é(", max_size=30), min_size=60, max_size=60))
def test_certain_spans_of_generated_texts(spark, texts):
    same(spark, texts)


def test_proposals_like_certain_ones_are_added(spark):
    sure = [(i, f"Please call +1 (212) 555-{i:04d} today") for i in range(300)]
    other = [(i, f"The count was {i * 7919 % 10**7:07d} at last") for i in range(300, 600)]
    rows = [*sure, *other, (600, "Please call 1 (212) 555-0199 today"), (None, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, certain string")
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert [tuple(s) for s in got[0]["certain"]] == [("phone", 12, 29)]
    assert not any(got[i]["added"] for i in range(600))
    assert [tuple(s) for s in got[600]["added"]] == [("phone", 12, 28)]
    assert personal_data.find_personal_data(docs.where("false")).count() == 0


def test_common_disguises_are_added(spark):
    # Half of the phone numbers lack the plus sign, and most addresses are spelled out.
    texts = [t for i in range(200) for t in (
        f"Please call +1 (212) 555-{i:04d} today", f"Please call 1 (212) 555-{i:04d} today", f"Write to clerk{i}@shop{i % 7}.example today",
        f"Write to clerk{i} [at] shop{i % 7} [dot] example today", f"Write to till{i} [at] shop{i % 5} [dot] example today",
        f"The count was {i * 7919 % 10**7:07d} at last", f"Number 4111 1111 1111 {1112 + 10 * i:04d} failed")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [s["kind"] for s in r["added"]] for r in personal_data.find_personal_data(docs).collect()}
    wanted = [[], ["phone"], [], ["email"], ["email"], []]
    assert all(got[i] == wanted[i % 7] for i in got if i % 7 < 6)
    assert not any(got[i] for i in got if i % 7 == 6)
