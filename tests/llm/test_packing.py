"""Packed sequences give back the tokens of every document, and sources keep their shares."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import texts_by_id
from threadlake.llm.packing import WordEncoder, pack_documents
from threadlake.llm.queries import packed_documents


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark, odd_docs, vocabulary):
    tricky = [(1000, "it's a<|endoftext|>b ́ x y\r\nİ ΣΣ", "s1"), (1001, "n" * 3000 + " 12345", "s1")]
    docs = odd_docs.select("doc_id", "text", "source").union(spark.createDataFrame(tricky))
    tokenizer = Tokenizer.from_file(vocabulary)
    want = {
        r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1] for r in docs.collect()
    }
    pieces = pack_documents(docs, vocabulary, window_tokens=8192).collect()
    got = defaultdict(dict)
    sequences = defaultdict(dict)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4")
        assert len(ids) == p["length"] > 0 and p["doc_tokens"] == len(want[p["doc_id"]])
        got[p["doc_id"]][p["start"]] = ids
        sequences[p["sequence_id"]][p["offset"]] = len(ids)
    for doc, ids in want.items():
        parts = [got[doc][s] for s in sorted(got[doc])]
        assert sorted(got[doc]) == list(np.cumsum([0] + [len(x) for x in parts[:-1]]))
        assert np.concatenate(parts).tolist() == ids
    for parts in sequences.values():
        assert sorted(parts) == list(np.cumsum([0] + [parts[k] for k in sorted(parts)][:-1]))
        assert sum(parts.values()) <= 2048


def test_words_of_all_letters(vocabulary):
    """Every letter inside, before and behind a word, many words at a time and in random order."""
    rng = random.Random(5)
    letters = [chr(c) for c in range(0x11000) if chr(c).isalpha() and not 0xAC00 <= c < 0xD7A4 and not 0x3400 <= c < 0x9FFF]
    words = [word for c in letters for word in (f"a{c}b", f"{c}.", f"x{c}", c.upper())]
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 40]) for i in range(0, len(words), 40)]
    encoder, tokenizer = WordEncoder(vocabulary), Tokenizer.from_file(vocabulary)
    for i in range(0, len(texts), 100):
        for text, ids in zip(texts[i : i + 100], encoder.encode(texts[i : i + 100]), strict=True):
            assert np.frombuffer(ids, encoder.kind).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_digests_of_packed_documents(spark, small_root, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = texts_by_id(spark.read.parquet(os.path.join(small_root, "documents.parquet")))
    for piece in packed_documents(spark, small_root, vocabulary).collect():
        ids = tokenizer.encode(texts[piece["doc_id"]] or "", add_special_tokens=False).ids + [1]
        part = np.array(ids[piece["start"] : piece["start"] + piece["length"]], "<u4")
        assert piece["ids_crc32"] == crc32(part.tobytes()) and piece["doc_tokens"] == len(ids)


def test_every_window_keeps_the_shares(spark, vocabulary):
    rows = [(i, "word " * (50 + i % 300), "big" if i % 4 else "small") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    source = {i: s for i, _, s in rows}
    for shares, want in ((None, 0.25), ({"small": 0.1, "big": 0.9}, 0.1)):
        tokens = defaultdict(lambda: defaultdict(int))
        for p in pack_documents(docs, vocabulary, shares, window_tokens=40_960).collect():
            tokens[p["window"]][source[p["doc_id"]]] += p["length"]
        full = [t for t in tokens.values() if t["big"]][:-1]
        assert len(full) >= 5
        for t in full:  # a queue is at most one document ahead or behind
            assert abs(t["small"] - want * 40_960) <= 800


def test_many_small_sources_spread_over_windows(spark, vocabulary):
    rows = [(i, "word " * 100, f"s{i}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = defaultdict(int)
    for p in pack_documents(docs, vocabulary, window_tokens=10_240).collect():
        sizes[p["window"]] += p["length"]
    assert max(sizes.values()) < 2 * 10_240


def test_empty_table(spark, vocabulary):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string, source string"), vocabulary).count() == 0
