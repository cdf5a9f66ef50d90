"""Aligned tokens against a plain comparison of both tokenizers' whole output."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.conftest import texts_by_id
from threadlake.llm.alignment import align_tokenizers

PARTS = [
    " ", "  ", "\n", "\n\n", "\t", "\r", "\r\n", "\xa0", "　", "a", "the", "The", ",", ".", "'s", "'", "12", "é", "İ", "漢字", "😀",
    "<|endoftext|>", "<s>", "▁", "<0x41>", "\x00", "\x1c", "\x85", "ing", " word", "#", "...", ";\r", "{", "​", "́",
]


@pytest.fixture(scope="module")
def vocabularies() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain(docs: list[tuple[int, str | None]], byte_level_path: str, piece_path: str) -> dict:
    a = Tokenizer.from_file(byte_level_path)
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=piece_path)
    byte_of = {}
    free = 256
    for byte in range(256):
        shown = 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174
        byte_of[chr(byte if shown else free)] = byte
        free += not shown
    spell_a = lambda i: bytes(byte_of[c] for c in a.id_to_token(i))
    spell_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    links, groups = {}, {}
    sizes = {}
    for doc, text in docs:
        links[doc], groups[doc], sizes[doc] = [], [], (0, 0)
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spelled = [[spell(i) for i in own] for own, spell in zip(ids, (spell_a, spell_b), strict=True)]
        if not text or any(b"".join(x) != (" " + text).encode() for x in spelled):
            continue
        ends = []
        for own, tokens in zip(ids, spelled, strict=True):
            at = 0
            ends.append({(at := at + len(t)): i for i, t in zip(own, tokens, strict=True)})
        sizes[doc] = tuple(map(len, ids))
        start = 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            links[doc].append((ends[0][end], ends[1][end]))
            groups[doc].append("|".join(",".join(str(i) for e, i in side.items() if start < e <= end) for side in ends))
            start = end
    counts = Counter(link for found in links.values() for link in found)
    highest = Counter()
    for (_, token), n in counts.items():
        highest[token] = max(highest[token], n)
    return {
        doc: (
            *sizes[doc], len(groups[doc]), len(found), sum(counts[x] == highest[x[1]] for x in found), sum(counts[x] for x in found),
            hashlib.sha256(";".join(groups[doc]).encode()).hexdigest() if found else "",
        )
        for doc, found in links.items()
    }


def test_matches_whole_texts(spark, odd_docs, small_root, vocabularies):
    rng = random.Random(4)
    made_up = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 9))) for _ in range(4000)]
    given = texts_by_id(spark.read.parquet(os.path.join(small_root, "documents.parquet")))
    texts = [*texts_by_id(odd_docs).values(), *made_up, *given.values(), *made_up[:500]]
    docs = list(enumerate(texts))
    got = align_tokenizers(spark.createDataFrame(docs, "doc_id long, text string"), *vocabularies)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == plain(docs, *vocabularies)


def test_repeated_rows_and_empty_table(spark, vocabularies):
    docs = spark.createDataFrame([(1, "one two")] * 3 + [(None, "one")], "doc_id long, text string")
    rows = align_tokenizers(docs, *vocabularies).collect()
    assert len(rows) == 4 and {r["count_sum"] for r in rows if r["doc_id"]} == {4 + 3}
    assert align_tokenizers(docs.limit(0), *vocabularies).count() == 0
