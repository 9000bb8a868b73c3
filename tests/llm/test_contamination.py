"""Benchmark text in documents against brute force. All texts are made up."""

import random
import re

import pytest

from flowforest.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, length):
    own, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        theirs = words_of(item)
        size = min(length, len(theirs))
        for run in {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else ():
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) == run:
                    hit |= set(range(at, at + size))
                    found |= {str(item_id)} - {"None"}
    return len(own), hit, sorted(found)


@pytest.mark.parametrize("length,piece", [(10, 1_500_000), (10, 150), (3, 40)])
def test_hits_equal_brute_force(spark, monkeypatch, length, piece):
    monkeypatch.setattr(contamination, "SLICE_BYTES", piece)
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdé9", k=draw.randint(1, 6))) for _ in range(300)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    items = [(i, text(draw.randint(10, 40))) for i in range(12)]
    items += [(20, "Solo"), (21, text(4)), (22, text(9)), (23, ""), (24, None), (None, text(30)), (25, items[0][1]), (25, items[1][1]), (2, items[2][1])]
    docs = [None, "", " .,- ", "one", "SOLO. solo-solo", "x" * 400, f"{'y' * 300} solo"]
    for _, item in items:
        own = (item or "").split()
        docs += [f"{text(30)}\n{item} {text(20)}", item, (item or "").upper().replace(" ", "--"), " ".join(own[1:]), f"{text(5)} {' '.join(own[2:14])} {text(9)} {' '.join(own[:9])}"]
    docs += [text(400) + " " + items[3][1], text(300), " ".join(item or "" for _, item in items)]
    table = spark.createDataFrame([(i, t, "p", "h") for i, t in enumerate([*docs, docs[7]])], "doc_id long, text string, print string, hash string").repartition(3)
    found = contamination.find_benchmark_text(table, spark.createDataFrame(items, "item_id long, text string"), length).collect()
    assert len(found) == len(docs) + 1
    for r in found:
        n, hit, names = brute_force([*docs, docs[7]][r.doc_id], items, length)
        assert (r.n_words, {k for s in r.spans for k in range(s.start, s.end)}, r["items"]) == (n, hit, names)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert contamination.find_benchmark_text(docs.limit(0), items).count() == 0
    assert {(r.n_words, len(r.spans), len(r["items"])) for r in contamination.find_benchmark_text(docs, items.limit(0)).collect()} == {(2, 0, 0), (0, 0, 0)}
