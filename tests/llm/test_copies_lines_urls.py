"""Copies, shared lines and URL rules against plain Python on small tables."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import reference
from tests.llm.conftest import texts_by_id
from threadlake.llm import copies, lines, queries, urls


def write_docs(docs, tmp_path) -> str:
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    return str(tmp_path)


def test_copies_match_brute_force(spark, odd_docs, tmp_path, odd_root):
    for root in (write_docs(odd_docs, tmp_path), odd_root):
        texts = texts_by_id(spark.read.parquet(os.path.join(root, "documents.parquet")))
        got = {r[0]: tuple(r)[1:] for r in queries.document_copies(spark, root).collect()}
        assert got == reference.copies(texts)


def test_copies_share_length_and_beginning_but_differ_later(spark):
    texts = {1: "a" * 300 + "x", 2: "a" * 300 + "y", 3: "a" * 300 + " y", 4: "b" * 301}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in copies.exact_copies(docs).collect()}
    assert got == {1: (1, 1), 2: (3, 2), 3: (3, 2), 4: (4, 1)}


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (None, "same"), (2, "other")], "doc_id long, text string")
    assert sorted(map(tuple, copies.exact_copies(docs).collect())) == [(1, 1, 2), (2, 2, 1)]
    assert lines.repeated_lines(docs).count() == 0


def test_line_dedup_matches_brute_force(spark, odd_docs, tmp_path, odd_root):
    for root in (write_docs(odd_docs, tmp_path), odd_root):
        texts = texts_by_id(spark.read.parquet(os.path.join(root, "documents.parquet")))
        got = {r[0]: tuple(r)[1:] for r in queries.document_line_dedup(spark, root).collect()}
        assert got == reference.line_dedup(texts)


def test_dropped_lines_are_runs(spark):
    a, b = "a" * 20, "b" * 20
    texts = [(1, f"{a}\n{b}\nown\n{a}"), (2, f"own\n{a}\n{b}"), (3, f"{b}\n{a}")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    dropped = lines.repeated_lines(docs)
    runs = {r["doc_id"]: [tuple(x) for x in r["dropped"]] for r in dropped.collect()}
    assert runs == {1: [(0, 1), (3, 3)], 2: [(1, 2)]}
    assert texts_by_id(lines.drop_lines(docs, dropped)) == {1: "own", 2: "own", 3: f"{b}\n{a}"}
    first = lines.repeated_lines(docs, keep="first")
    assert {r["doc_id"] for r in first.collect()} == {2, 3}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert copies.exact_copies(docs).count() == 0
    assert lines.repeated_lines(docs).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string")
    assert urls.judge_urls(pages, urls.word_rules()).count() == 0


HOSTS = st.lists(st.sampled_from(["example", "com", "net", "www", "EN", "mycom", "a-b"]), max_size=4).map(".".join)
URLS = st.builds(
    lambda s, h, p: s + h + p,
    st.sampled_from(["http://", "https://", "", "x://y://"]),
    HOSTS,
    st.sampled_from(["", "/", "/en/", "/en", "/es/1?q=/en/", "?a=b://c", "#top", "/fr/x#y", "/en/\nz"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), URLS), min_size=30, max_size=60))
def test_site_rules_match_brute_force(spark, found):
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(found)], "page_id long, url string, host string")
    rules = list(queries.SITE_RULES)
    for row in urls.judge_urls(pages, urls.site_rules(rules)).collect():
        host, path, rule, verdict = reference.url_rule(found[row["page_id"]], rules)
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdict or "allow")


def test_unwanted_words_are_whole_labels(spark):
    hosts = {"best-casino.org": "block", "casino.org": "block", "casinoroyal.org": "allow", "ok.org/casino": "allow"}
    pages = spark.createDataFrame([(h, f"http://{h}") for h in hosts], "page_id string, url string")
    got = {r["page_id"]: r["verdict"] for r in urls.judge_urls(pages, urls.word_rules()).collect()}
    assert got == hosts


def test_rule_is_filed_under_its_rarest_token(spark):
    rows = [(f"h{i}.example.com", "/") for i in range(5)] + [("rare.example.com", "/")]
    rule = [("r", r"rare\.example\.com", ["com", "example", "rare"], "block", 0)]
    found = urls.filter_urls(spark.createDataFrame(rows, "host string, path string"), spark.createDataFrame(rule, urls.RULE_COLUMNS))
    assert [r["host"] for r in found.collect()] == ["rare.example.com"]
