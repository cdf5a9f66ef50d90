"""Suffix arrays and repeated passages against brute force."""

from __future__ import annotations

import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import reference
from tests.llm.conftest import texts_by_id
from threadlake.llm import queries
from threadlake.llm.passages import repeated_passages
from threadlake.llm.suffixes import common_prefixes, suffix_array


@settings(max_examples=300, deadline=None)
@given(st.text("ab\x00\xff", max_size=60).map(lambda t: t.encode("latin-1")) | st.binary(max_size=60))
def test_suffix_array(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, len(text) + 2)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = common_prefixes(data, order, 100)
    for i in range(1, len(order)):
        a, b = text[order[i - 1] :], text[order[i] :]
        assert shared[i] == len(os.path.commonprefix([a, b]))


def brute_force(docs: dict, size: int = 100) -> dict:
    seen, out = set(), {}
    for doc in sorted(docs):
        data = (docs[doc] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            window = data[i : i + size]
            if window in seen:
                gone[i : i + size] = b"\x01" * size
            seen.add(window)
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        n_spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc] = (len(data), sum(gone), n_spans, reference.hashlib.sha256(kept).hexdigest())
    return out


def shared_passages() -> dict:
    """Made-up texts that share passages of many lengths, some overlapping or within one text."""
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choices("abcdé \n漢", k=n))
    pool = [letters(n) for n in (40, 90, 98, 99, 100, 101, 150, 400)]
    docs = {}
    for i in range(60):
        parts = []
        for _ in range(rng.randrange(5)):
            passage = rng.choice(pool)
            cut = rng.randrange(len(passage) // 2)
            parts += [letters(rng.randrange(60)), passage[cut:] if rng.random() < 0.5 else passage]
        docs[i * 5 % 61] = "".join(parts)
    return docs | {100: "z" * 99, 101: "z" * 100, 102: "z" * 350, 103: "xy" * 200}


def test_matches_brute_force(spark, odd_docs, tmp_path, odd_root):
    made = shared_passages() | {1000 + k: v for k, v in texts_by_id(odd_docs).items()}
    spark.createDataFrame(list(made.items()), "doc_id long, text string").repartition(4).write.parquet(
        os.path.join(tmp_path, "documents.parquet")
    )
    for root in (str(tmp_path), odd_root):
        docs = texts_by_id(spark.read.parquet(os.path.join(root, "documents.parquet")))
        got = {r[0]: tuple(r)[1:] for r in queries.document_passages(spark, root).collect()}
        want = brute_force(docs)
        assert {k: (got[k], v) for k, v in want.items() if got[k] != v} == {}


def test_repeated_rows_count_once(spark, tmp_path):
    docs = shared_passages()
    rows = spark.createDataFrame(list(docs.items()) * 2 + [(102, docs[102])], "doc_id long, text string")
    rows.repartition(4).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    got = sorted(map(tuple, queries.document_passages(spark, str(tmp_path)).collect()))
    want = brute_force(docs)
    assert got == sorted((k, *want[k]) for k in [*docs, *docs, 102])


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
