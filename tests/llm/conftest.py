"""Small made-up documents that hold the odd cases every corpus operator has to handle."""

from __future__ import annotations

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, lines string, count string, bucket int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, ties, repeated texts, and columns whose names operators use inside."""
    shared = "This line stands in many documents of the test."
    texts = [
        None,
        "",
        " \t\n",
        shared + "\nonly here, one",
        "  " + shared.upper() + "\t\nonly here, two\n\n",
        shared + "\n" + shared + "\nlast",
        "only here, one " + shared,
        "a b c",
        "A  b\nc",
        "ab c",
        "\U0001f600 Grüße \U00010400 漢字",
        "word " * 30_000 + "\n" + shared,
        "x" * 50_000,
        "...\n1234\n...",
    ]
    rows = [(i * 7 % 97, t, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 2}", i, "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def texts_by_id(docs) -> dict:
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
