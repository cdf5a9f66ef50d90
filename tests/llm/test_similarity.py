"""The Jaccard join against brute force over all pairs."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np

from tests.llm.conftest import texts_by_id
from tests.llm.reference import LOWER, SPACE
from threadlake.llm import similarity
from threadlake.llm.similarity import Segments, similar_groups


def brute_force(docs: dict, n_words: int, percent: int) -> dict:
    sets = {}
    for doc, text in docs.items():
        words = [w for w in re.split(f"[{SPACE}]+", (text or "").translate(LOWER)) if w]
        runs = [tuple(words[i : i + n_words]) for i in range(max(len(words) - n_words + 1, 1))]
        sets[doc] = set(runs) if words else set()
    group = {doc: doc for doc in docs}
    order = sorted(docs)
    holders = defaultdict(set)
    for doc in order:
        for other in {o for run in sets[doc] for o in holders[run]}:
            both = len(sets[doc] & sets[other])
            if 100 * both >= percent * (len(sets[doc]) + len(sets[other]) - both) and group[doc] != group[other]:
                old, new = max(group[doc], group[other]), min(group[doc], group[other])
                group.update({d: new for d in order if group[d] == old})
        for run in sets[doc]:
            holders[run].add(doc)
    return {doc: (len(sets[doc]), group[doc]) for doc in docs}


def near_copies(seed: int) -> dict:
    """Families whose members differ by few or many words, chains of small steps, and tiny texts."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + rng.choice("ijklmnop") + rng.choice("qrstuvwx")
    docs = {}
    for size in (1, 3, 6, 9, 14, 20, 30, 60, 150, 400):
        base = [word() for _ in range(size)]
        for _ in range(12):
            base = list(base)
            for _ in range(rng.randrange(0, 2 + size // 25)):
                base[rng.randrange(size)] = word()
            docs[len(docs) * 3 % 1009] = rng.choice([" ", "\n"]).join(base + [word() for _ in range(rng.randrange(0, 1 + size // 20))])
    return docs


def test_matches_brute_force(spark, odd_docs, small_root):
    tables = [near_copies(1), near_copies(2) | {2000 + k: v for k, v in texts_by_id(odd_docs).items()}]
    for docs in tables:
        table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
        for n_words, percent in ((4, 85), (5, 80)):
            got = {r[0]: (r[1], r[2]) for r in similar_groups(table, n_words, percent / 100).collect()}
            assert got == brute_force(docs, n_words, percent)


def test_repeated_rows_lose_no_links(spark):
    """Two near copies and, with a smaller doc_id, a text that is close to both but similar to neither."""
    rng = random.Random(1)
    words = lambda n: ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n)]
    docs = {}
    for size, apart in ((9, 1), (13, 1), (18, 2), (27, 3), (36, 4)):
        for _ in range(200):
            base = words(size)
            for text in (base[: -apart - 1] + words(apart + 1), base, base[:-apart] + words(apart)):
                docs[len(docs)] = " ".join(text)
    table = spark.createDataFrame(list(docs.items()) * 2, "doc_id long, text string")
    assert {r[0]: (r[1], r[2]) for r in similar_groups(table, 1, 0.8).collect()} == brute_force(docs, 1, 80)


def test_given_documents(spark, odd_root):
    docs = spark.read.parquet(os.path.join(odd_root, "documents.parquet"))
    got = {r[0]: (r[1], r[2]) for r in similar_groups(docs).collect()}
    assert got == brute_force(texts_by_id(docs), 5, 80)


def test_similar_sets_share_an_entry():
    rng = np.random.default_rng(3)
    for least in (0.8, 0.85):
        segments = Segments(least)
        for size in (2, 5, 8, 13, 18, 40, 99, 300, 2000):
            for _ in range(40):
                a = np.unique(rng.integers(0, 2**63, size, np.uint64))
                apart = int((1 - least) / (1 + least) * 2 * size)
                b = np.unique(np.concatenate([a[apart // 2 :], rng.integers(0, 2**63, apart // 2, np.uint64)]))
                entries = [set(np.concatenate(segments.index(x, 0)[0]).tolist()) for x in (a, b)]
                assert entries[0] & entries[1]


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_form_letters_that_do_not_link(spark, monkeypatch):
    """One letter with two other words in each copy: no two copies are similar enough, and none costs a row."""
    rng = random.Random(7)
    letter = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(86)]
    docs = {i: " ".join([*letter[:30], f"name{i}", *letter[31:60], f"town{i}", *letter[61:]]) for i in range(600)}
    emitted = []
    links = similarity._bucket_links
    monkeypatch.setattr(similarity, "_BLOCK", 250)
    monkeypatch.setattr(similarity, "_bucket_links", lambda *a: emitted.append(links(*a)) or emitted[-1])
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    assert {r[0]: (r[1], r[2]) for r in similar_groups(table).collect()} == brute_force(docs, 5, 80)
    assert emitted[0].count() == 0
