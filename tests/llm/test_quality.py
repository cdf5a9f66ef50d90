"""The quality rules against plain Python, and the classifier on labelled documents it never saw."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.conftest import texts_by_id
from tests.llm.reference import SPACE
from threadlake.llm.quality import COUNTS, judge_quality, train_quality


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    counts = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
    return *counts, len(words) < 50 or 100 * len(repeated) > 50 * len(words)


def test_rules(spark, odd_docs, small_root):
    rng = random.Random(2)
    made_up = [(1000 + i, "".join(rng.choice(["a", "b", "é", " ", "\n", "  ", "#", "A", "\t"]) for _ in range(rng.randrange(200)))) for i in range(400)]
    given = spark.read.parquet(os.path.join(small_root, "documents.parquet")).select(F.col("doc_id") + 10_000, "text")
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(made_up)).union(given)
    got = {r["doc_id"]: (*(r[c] for c in COUNTS), r["base_failed"]) for r in judge_quality(docs, None).collect()}
    assert got == {doc: plain(text) for doc, text in texts_by_id(docs).items()}


def test_held_out_labels(spark, odd_root):
    docs = spark.read.parquet(os.path.join(odd_root, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(odd_root, "labels.parquet"))
    test = F.col("doc_id") % 4 == 0
    model = train_quality(docs, labels.where(~test))
    judged = judge_quality(docs, model).join(labels.where(test).distinct(), "doc_id").where("not base_failed and quality is not null")
    rows = judged.select("quality", "kept").collect()
    assert len(rows) > 50 and sum(r["quality"] == r["kept"] for r in rows) >= 0.95 * len(rows)


def test_nothing_to_learn(spark, odd_docs):
    one_class = odd_docs.select("doc_id", F.lit(1).alias("quality"))
    assert train_quality(odd_docs, one_class) is None
    assert train_quality(odd_docs.limit(0), one_class) is None
    assert judge_quality(odd_docs.limit(0), None).count() == 0
    assert judge_quality(odd_docs.union(odd_docs), None).count() == 2 * odd_docs.count()
