"""Every stage's decisions reach the packed sequences."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_stages_take_effect(spark, odd_docs, tmp_path):
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    item, base, line = words(30), words(200), words(6)
    texts = {
        1: words(80),
        2: "123 456 ...",
        3: base,
        4: base + " more words",
        5: words(50) + " " + item + " " + words(50),
        6: words(90) + "\n" + line,
        7: words(90) + "\n" + line,
        8: words(90) + "\n" + line,
        9: None,
    }
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    docs = spark.createDataFrame(
        [(k, v, "en", f"s{k % 2}", len(v or "")) for k, v in texts.items()],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    root = str(tmp_path)

    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).cache()
        assert docs.columns == columns
        left[name] = {r["doc_id"] for r in docs.collect()}
    assert left["known languages"] == left["shared lines"] == {1, 3, 4, 5, 6, 7, 8}
    assert left["near copies"] == {1, 3, 5, 6, 7, 8}
    assert left["benchmark leaks"] == {1, 3, 6, 7, 8}
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert [line in kept[k]["text"] for k in (6, 7, 8)] == [False, False, True]
    assert all(r["n_chars"] == len(r["text"]) for r in kept.values())
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, root).collect()} == set(kept)


def test_odd_documents(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
