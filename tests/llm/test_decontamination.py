"""Leaked benchmark items: exact, edited and absent."""

import random
import tracemalloc

import numpy as np

from tillsight.llm import decontamination

rng = random.Random(3)
WORDS = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]


def passage(count):
    return rng.choices(WORDS, k=count)


def plain_score(item, text):
    """Smith-Waterman cell by cell."""
    rows = [[0] * (len(text) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            rows[i][j] = max(0, rows[i - 1][j - 1] + (2 if a == b else -1), rows[i - 1][j] - 1, rows[i][j - 1] - 1)
    return max(map(max, rows)) / (2 * len(item))


def test_alignment_equals_the_plain_algorithm():
    for _ in range(60):
        a, b = (np.array(rng.choices(range(4), k=rng.randint(1, 12))) for _ in range(2))
        score, first, last = decontamination.align(a, b)
        assert score == plain_score(a.tolist(), b.tolist())
        assert score == 0 or plain_score(a.tolist(), b[first:last + 1].tolist()) == score


def test_leaks_are_found_and_clean_documents_are_not(spark):
    items = [passage(40) for _ in range(30)]
    edited = [w if k % 7 else "changed" for k, w in enumerate(items[1])]
    shorter = items[2][:18] + items[2][21:]
    docs = [(0, " ".join(passage(300) + items[0] + passage(50))), (1, " ".join(passage(30) + edited + passage(30))),
            (2, ", ".join(passage(9) + shorter).upper()), (3, " ".join(passage(5000))), (4, None), (5, ""),
            (6, " ".join(items[3][:8] + passage(100))), (None, " ".join(items[4]))]
    # An item that half of all documents share is found in each of them.
    docs += [(i, " ".join(passage(20) + items[5])) for i in range(10, 30)]
    bench = [(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, ""), (92, "two words"), (0, " ".join(items[0]))]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    tests = spark.createDataFrame(bench, "item_id long, text string")
    rows = decontamination.find_leaks(table, tests).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(0, 0), (1, 1), (2, 2), (None, 4)} | {(i, 5) for i in range(10, 30)}
    whole = next(r for r in rows if r["doc_id"] == 0)
    assert whole["score"] == 1 and docs[0][1][whole["start"]:whole["end"]] == " ".join(items[0])
    kept = decontamination.without_leaks(table, tests)
    assert kept.schema == table.schema and {r["doc_id"] for r in kept.collect()} == {3, 4, 5, 6}
    assert decontamination.find_leaks(table, tests.where("false")).count() == 0
    assert decontamination.find_leaks(table.where("false"), tests).count() == 0


def test_copies_with_regular_edits_are_found(spark):
    items = [passage(40) for _ in range(30)]
    # Deliberately altered copies, made up for the test: every fourth, fifth or sixth word is replaced.
    edited = [[w if k % (4 + i % 3) else "changed" for k, w in enumerate(item)] for i, item in enumerate(items)]
    # The unaltered items make n-grams that an edit broke the rarest ones.
    docs = [(i, " ".join(passage(30) + t + passage(30))) for i, t in enumerate(edited + items)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(table, tests).collect()}
    assert found == {(i, i % 30) for i in range(60)}
    assert decontamination.without_leaks(table, tests).count() == 0


def test_a_copy_with_many_added_words_is_aligned_whole():
    item = passage(40)
    text = passage(50) + item[:3] + [w for word in item[3:] for w in ("added", word)] + passage(50)
    index = decontamination.build_index([(1, " ".join(item))])
    found = decontamination.leaks(decontamination.encode(" ".join(text), index.numbers()), index, 0.5)
    assert [(n, score) for n, score, _, _ in found] == [(0, plain_score(item, text))]


def test_blocks_of_items_give_the_same_result(spark, monkeypatch):
    items = [(i, " ".join(passage(20))) for i in range(12)]
    docs = spark.createDataFrame([(i, t) for i, t in items], "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 500)
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, tests).collect()} == {(i, i) for i in range(12)}


def test_a_long_item_is_aligned_in_little_memory():
    item, around = passage(4000), passage(3000)
    index = decontamination.build_index([(1, " ".join(item))])
    words = decontamination.encode(" ".join(around + item + around), index.numbers())
    tracemalloc.start()
    score, first, last = decontamination.align(index.items[0], words)
    used = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (score, first, last) == (1, 3000, 6999) and used < 50_000_000
