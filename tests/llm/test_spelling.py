"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from threadlake.llm import spelling
from threadlake.llm.spelling import count_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if abs(len(v) - len(w)) <= 1 and v != w and one_edit(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (counts[word], len(near[word]), form[word], counts.get(form[word]), root)
    return out


def made_up_counts(letters: str, sizes: range, n: int, seed: int) -> dict[str, int]:
    rng = random.Random(seed)
    return {"".join(rng.choices(letters, k=rng.choice(sizes))): int(10 ** rng.uniform(0.4, 6)) for _ in range(n)}


@pytest.mark.parametrize("block", [4096, 50])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "_BLOCK", block)
    monkeypatch.setattr(spelling, "_PORTION", 1500)
    counts = made_up_counts("abé", range(7, 10), 700, 1) | made_up_counts("ab", range(2, 8), 150, 2) | {"aaaaaaa": 5, "aaaaaaaa": 60, "aaaaaaaaa": 700}
    words = spark.createDataFrame([*counts.items(), (None, 4)], "word string, n long")
    got = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling_variants(words).collect()}
    assert got == plain(counts)
    assert any(v[4] != v[2] and v[2] for v in got.values())


def test_counts_whole_texts(spark, odd_root, odd_docs):
    for docs in (odd_docs, spark.read.parquet(os.path.join(odd_root, "documents.parquet"))):
        expected = Counter()
        for (text,) in docs.select("text").collect():
            runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
            expected.update(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in runs)
        expected = {w: n for w, n in expected.items() if len(w) >= 7 and n >= 2}
        assert dict(count_words(docs).collect()) == expected


def test_empty_table(spark):
    assert spelling_variants(count_words(spark.createDataFrame([], "text string"))).count() == 0
