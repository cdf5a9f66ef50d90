"""Language identification by held-out accuracy and on odd texts."""

from __future__ import annotations

import os

from threadlake.llm import language, queries


def test_held_out_accuracy(spark, small_root):
    root = os.path.join(os.path.dirname(small_root), "sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = queries.document_languages(spark, root).collect()
    held = [r for r in rows if r["held_out"] and truth[r["doc_id"]]]
    assert len(rows) == len(truth) and len(held) > 100
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) >= 0.95 * len(held)


def test_texts_without_letters_are_undetermined(spark, odd_docs):
    labelled = spark.createDataFrame(
        [("the cat sat on the mat", "en"), ("die Katze saß auf der Matte", "de"), (None, "de"), ("lost", None)],
        "text string, lang string",
    )
    model = language.train_languages(labelled)
    assert model.languages == ["de", "en"]
    got = {r["doc_id"]: r for r in language.identify_language(odd_docs, model).collect()}
    for row in odd_docs.collect():
        letters = any(c.isalpha() for c in row["text"] or "")
        assert (got[row["doc_id"]]["lang_pred"] != "und") == letters
        assert 0 <= got[row["doc_id"]]["score"] <= 1


def test_long_text_scores_like_its_parts(monkeypatch):
    text = "Der schnelle braune Fuchs \U00010400 springt über den faulen Hund. " * 50
    whole = sorted(b for _, part in language._pieces([text, "ab"]) for b in part)
    monkeypatch.setattr(language, "PIECE", 64)
    assert whole == sorted(b for _, part in language._pieces([text, "ab"]) for b in part)


def test_without_training_rows(spark, odd_docs):
    model = language.train_languages(odd_docs.where("false"))
    assert {r["lang_pred"] for r in language.identify_language(odd_docs, model).collect()} == {"und"}
