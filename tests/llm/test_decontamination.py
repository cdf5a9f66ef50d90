"""Benchmark passages are found whole, cut and with replaced words; other texts are not."""

from __future__ import annotations

import math
import random

from threadlake.llm.decontamination import benchmark_overlaps


def words(rng, n):
    return ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n)]


def test_planted_passages(spark, odd_docs):
    rng = random.Random(5)
    items = {i: words(rng, n) for i, n in enumerate([14, 25, 40, 60])}
    docs, want = {}, set()
    for i, item in items.items():
        for kind in range(4):
            passage = list(item)
            if kind == 1:  # one word in eight replaced
                for k in range(3 + i, len(passage), 8):
                    passage[k] = "other"
            if kind == 2:  # upper case and punctuation
                passage = [w.upper() + "," for w in passage]
            if kind == 3:  # only the end of the item, at the beginning of the document
                passage = passage[-14:]
            before = [] if kind == 3 else words(rng, 30)
            docs[100 + 10 * i + kind] = " ".join(before + passage + words(rng, 20))
            want.add((100 + 10 * i + kind, i))
        docs[200 + i] = " ".join(words(rng, 50) + item[:7] + words(rng, 50))  # too short to count
        docs[300 + i] = " ".join(rng.sample(item, len(item)))  # same words, other order
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    table = table.unionByName(odd_docs.select("doc_id", "text"))
    benchmark = spark.createDataFrame(
        [(i, " ".join(w), "x") for i, w in items.items()] + [(7, None, "x"), (8, "", None), (None, "a b", "y")],
        "item_id long, text string, doc_id string",
    )
    found = benchmark_overlaps(table, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want
    assert all(r["n_equal"] >= 0.8 * min(13, r["n_words"]) for r in found)
    assert {r["start"] for r in found if r["doc_id"] % 10 == 0} == {30}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlaps(none, items).count() == 0


def test_items_of_all_lengths(spark):
    """Items of 1 to 12 words, with as many replaced words as the similarity allows and with one more."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))
    items, docs, expected = [], [], set()
    for size in range(1, 13):
        item = [word() for _ in range(size)]
        items.append((size, " ".join(item)))
        allowed = size - math.ceil(0.8 * size)
        for replaced in (0, allowed, allowed + 1):
            for _ in range(6):
                text = list(item)
                for at in rng.sample(range(size), replaced):
                    text[at] = word()
                docs.append((len(docs), " ".join([word(), word(), *text, word()])))
                if replaced <= allowed:
                    expected.add((docs[-1][0], size))
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
