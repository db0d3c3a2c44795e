"""Benchmark passages in documents against a search of every window in plain Python."""

import random
import re

from pyspark.sql import functions as F

from gridlens.llm.decontamination import benchmark_overlap, word_count

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in WORDS.findall(text or "")]


def tables():
    """Made-up items and documents that hold whole, cut, joined and changed parts of them."""
    random.seed(5)
    some = lambda n: [random.choice(["a", "B", "cé", "d4", "É", "Fg", "the", "x" * 30]) for _ in range(n)]
    items = [" ".join(some(n)) for n in (1, 2, 3, 4, 9, 10, 11, 25, 60)]
    items = [*enumerate(items), (10, None), (11, " -- "), (12, "one of, three-words"), (12, "Another Text with that id"), (None, "nameless item"), (7, items[7])]
    docs = [None, "", "!?", "the", items[7][1] + " " + items[7][1], "x" * 300_000, "nameless, ITEM", "another text with THAT id", "a B cé"]
    for _ in range(60):
        text = some(random.randrange(30))
        for _ in range(random.randrange(3)):
            piece = words(random.choice(items)[1])
            text += piece[random.randrange(3) : len(piece) - random.randrange(2)] + some(random.randrange(4))
        docs.append(random.choice([" ", ", ", "\n"]).join(text))
    docs.append(" ".join(some(4000) + words(items[8][1])))
    return [*enumerate(docs), (4, docs[4]), (4, "another document with that id"), (None, docs[7]), (None, docs[8])], items


def test_every_occurrence_counts(spark):
    docs, items = tables()
    windows = {}
    for item, text in items:
        found = words(text)
        size = min(len(found), 10)
        for k in range(len(found) - size + 1 if found else 0):
            windows.setdefault(tuple(found[k : k + size]), set()).add(item)
    expected = []
    for doc, text in docs:
        found, hit, held = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(found) - size + 1):
                if (window := tuple(found[k : k + size])) in windows:
                    hit.update(range(k, k + size))
                    held |= windows[window]
        expected.append((doc, len(found), len(hit), sorted(str(i) for i in held if i is not None), bool(hit)))
    got = benchmark_overlap(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_without_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert [tuple(r) for r in benchmark_overlap(docs, items.limit(0)).collect()] == [(1, 2, 0, [], False)]
    assert benchmark_overlap(docs.limit(0), items).collect() == []


def test_word_counts(spark):
    texts = [None, "", " ", "!?", "a", " a", "a\n", "--a b--", "É à la_carte, d4", "x\x00y\x7fz", "日本 語"]
    rows = spark.createDataFrame([*enumerate(texts)], "id int, text string").select("id", word_count(F.col("text"))).collect()
    assert dict(map(tuple, rows)) == {k: len(words(text)) for k, text in enumerate(texts)}
