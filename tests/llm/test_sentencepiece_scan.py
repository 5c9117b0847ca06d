"""Chunked encoding against the SentencePiece library, and exact round trips."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tillsight.llm import sentencepiece_scan as scan

TEXTS = ["", " ", "a", "Hello world", "  two  spaces   and\n\nline breaks \n", "Übergrößenträger façade ñandú", "日本語のテキスト🙂🙂",
         "internationalization" * 6, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "x = {'k': [1, 2, 3]};\treturn 3.14159e-10", "<s> <0x0A> </s>",
         "straightforwardstraightforward straightforward", "\x00 ﻿ end"]


@pytest.fixture(scope="module")
def bpe():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def unigram(bpe):
    """The same pieces as a unigram model: only the model type differs."""
    trainer = dict(scan._fields(bpe))[2]
    assert trainer.count(b"\x18\x02") == 1
    return bpe.replace(trainer, trainer.replace(b"\x18\x02", b"\x18\x01"))


def states_in_order(tables):
    """The states of the best path at all boundaries, by walking through the tables from the first to the last."""
    best = {a: (0.0, [a]) for a, _ in tables[0]}
    for table in tables:
        after = {}
        for (a, b), score in table.items():
            if a in best and (b not in after or best[a][0] + score > after[b][0]):
                after[b] = best[a][0] + score, [*best[a][1], b]
        best = after
    return max(best.values())[1]


def in_chunks(own, text, size):
    z = own.processor.normalize(text)
    cuts = [(a, min(len(z), a + size)) for a in range(0, len(z), size)]
    if not cuts:
        return []
    path = states_in_order([{(a, b): s for a, b, s in own.transfer(z, *cut)} for cut in cuts])
    return [i for cut, a, b in zip(cuts, path, path[1:]) for i in own.between(z, *cut, a, b)]


def made_up_texts(count):
    rng = random.Random(5)
    parts = ["the", "ing", "tion", "a", "b", " ", " ", "\n", "é", "ß", "ab", "stra", "ight", "12", "..", "🙂", "▁", "er", "E"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(count)]


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_ids_equal_the_library_for_every_chunk_size(kind, request):
    model = request.getfixturevalue(kind)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    own, pieces = scan.lattice(model), scan.piece_bytes(model)
    assert own.bpe == (kind == "bpe")

    def same(got, want):
        if kind == "bpe":
            return got == want
        # The library adds single-precision scores and so may miss the best path by a little.
        total = [sum(map(library.get_score, ids)) for ids in (got, want)]
        return scan.text_of(got, pieces) == scan.text_of(want, pieces) and total[0] >= total[1]

    for text in TEXTS + made_up_texts(150):
        want = library.encode(text)
        assert same(own.encode(own.processor.normalize(text)), want), text
        for size in (1, 3, 7, 20):
            assert same(in_chunks(own, text, size), want), (text, size)


def test_tables_combine_to_the_best_path(spark):
    """Made-up tables of documents of 1 to 9 chunks, with states that lead nowhere."""
    rng, rows, want = random.Random(4), [], {}
    for row, count in enumerate([1, 2, 3, 4, 5, 7, 8, 9]):
        bounds = [[(n, n + k) for k in range(rng.randint(1, 3))] for n in range(count + 1)]
        tables = [{(a, b): -rng.random() for a in left for b in right if (a, b) == (left[0], right[0]) or rng.random() < 0.6}
                  for left, right in zip(bounds, bounds[1:])]
        path = states_in_order(tables)
        want |= {(row, n): ends for n, ends in enumerate(zip(path, path[1:]))}
        rows += [(row, n, count - 1, a, b, score) for n, table in enumerate(tables) for (a, b), score in table.items()]
    state = "struct<first:long,end:long>"
    table = spark.createDataFrame(rows, f"row long, chunk long, last long, a {state}, b {state}, score double")
    got = scan.boundary_states(table).collect()
    assert {(r["row"], r["chunk"]): (tuple(r["a"]), tuple(r["b"])) for r in got} == want and len(got) == len(want)


def test_documents_round_trip(spark, bpe):
    long = " ".join(made_up_texts(300)).replace("▁", "_")
    texts = [None, *(t for t in TEXTS), long, long, "nospaces" * 500]
    docs = spark.createDataFrame([(i if i else None, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, row long, ids string")
    library = sentencepiece.SentencePieceProcessor(model_proto=bpe)
    rows = scan.decode(scan.encode(docs, bpe, chunk_chars=500), bpe).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"] or 0] or ""
        assert row["text"] == text and row["token_ids"] == library.encode(text)
    assert scan.encode(docs.where(F.lit(False)), bpe).count() == 0
