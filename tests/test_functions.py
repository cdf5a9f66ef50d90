"""Column rules against plain-Python statements of them on generated text."""

from __future__ import annotations

import re
from urllib.parse import quote

from hypothesis import given, settings
from hypothesis import strategies as st

from threadlake.functions.text import hashtags, mentions
from threadlake.functions.urls import percent_encode

_WORD = "A-Za-z0-9_"


def _py_hashtags(text):
    if text is None:
        return set()
    tags = set()
    for m in re.finditer(r"#([A-Za-z0-9_]+)", text):
        start = m.start()
        if start == 0 or not re.match(f"[{_WORD}]", text[start - 1]):
            tags.add(m.group(1).lower())
    return tags


def _py_mentions(text):
    return set() if text is None else {m.lower() for m in re.findall(r"@([A-Za-z0-9_]+)", text)}


_alphabet = st.sampled_from(list("ab_Z9#@ #\n.,é東🙂&;") + ["##", "@@", "#a#b", "x#y", "@Harbor_line"])
_texts = st.one_of(st.none(), st.lists(_alphabet, max_size=25).map("".join), st.text(max_size=20))


@settings(max_examples=40, deadline=None)
@given(st.lists(_texts, min_size=1, max_size=30))
def test_hashtags_and_mentions_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "text string")
    rows = df.select(hashtags("text").alias("h"), mentions("text").alias("m")).collect()
    for value, row in zip(values, rows):
        assert set(row["h"]) == _py_hashtags(value), value
        assert len(row["h"]) == len(set(row["h"]))
        assert set(row["m"]) == _py_mentions(value), value


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=20), min_size=1, max_size=30))
def test_percent_encoding_matches_rfc3986_unreserved(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "q string")
    rows = df.select(percent_encode("q").alias("e")).collect()
    for value, row in zip(values, rows):
        assert row["e"] == quote(value, safe="-._~"), value
