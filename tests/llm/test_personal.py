"""Identifiers against the plain patterns, and contexts that reveal unknown ones. All data are made up."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from threadlake.llm import personal
from threadlake.llm.personal import fixed_spans, personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(text: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed([int(c) for c in text if c.isdigit()])):
        total += digit if i % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def plain(text: str) -> list:
    n = lambda m: sum(c in "0123456789" for c in m[0])
    out = [("email", *m.span()) for m in EMAIL.finditer(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= n(m) <= 19 and luhn(m[0])]
    return out + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= n(m) <= 15]


PARTS = ["a", "b.", "@", "@x.y", ".", "-", " ", "+", "(", "1", "25", "255", "256", "0001", "4111 1111-1111 1111", "+49 ", "é", "٣", "\n"]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_fixed_patterns_match_their_definition(text):
    assert fixed_spans(text) == plain(text)


def test_long_words_stay_cheap():
    assert fixed_spans("a" * 300_000 + "@ " + "1" * 300_000) == []


def test_contexts_reveal_unknown_identifiers(spark, odd_docs):
    texts = [f"ticket {i} was closed. Write to me at user{i}@mail.example today" for i in range(40)]
    texts += ["Please write to me at jane2024(at)mail.example soon", "the year 20242025 was good"]
    docs = spark.createDataFrame([(i + 1000, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in personal_data(docs.unionByName(odd_docs.select("doc_id", "text"))).collect()}
    assert len(rows) == 42 + odd_docs.count()
    learned = {d: [texts[d - 1000][s["start"] : s["end"]] for s in r["learned"]] for d, r in rows.items() if r["learned"]}
    assert learned == {1040: ["jane2024(at)mail.example"]}
    assert rows[1040]["learned"][0]["kind"] == "email"


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_candidates_and_their_contexts():
    """Made-up identifiers: digits before an @ and long words before an identifier change nothing."""
    found = lambda text: [(text[s:e], context) for context, _, _, s, e in personal._candidates(text, [])]
    assert found("write to user42@localhost, now") == [("user42@localhost", "write to")]
    assert found(f"{'x' * 300} {'y' * 200} id1234") == [("id1234", f"{'x' * 300} {'y' * 200}")]
    assert found("call a1b2 or a1b2c3d4") == [("a1b2c3d4", "a0b0 or")]
