"""Language identification with multinomial naive Bayes over hashed character trigrams.

Spark counts the trigrams of labelled documents per language; the resulting matrix of log
probabilities is a fixed number of buckets per language, goes to every executor once, and
scores whole texts in numpy batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
UNDETERMINED = "und"

# Characters per numpy step: long texts are scored in pieces, short ones together.
PIECE = 500_000

_LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)])


def _letters(codes: np.ndarray) -> np.ndarray:
    """Which code points are letters, in any script."""
    found = _LETTER[np.minimum(codes, 0xFFFF)]
    for code in np.unique(codes[codes > 0xFFFF]):
        found[codes == code] = chr(code).isalpha()
    return found


def _pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text index, bucket) of every trigram around a letter, a bounded number at a time.

    Letters are in lower case, all other characters count as spaces, and each text stands
    between spaces.
    """
    rows: list[int] = []
    parts: list[str] = []
    held = 0

    def flush() -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters(codes)
        codes = np.where(letter, codes, 32).astype(np.uint64)
        owner = np.repeat(np.array(rows), [len(p) for p in parts])
        inside = letter[1:-1] & (owner[:-2] == owner[2:])
        mixed = codes[:-2] * 0x9E3779B97F4A7C15 + codes[1:-1] * 0xC2B2AE3D27D4EB4F + codes[2:] * 0x165667B19E3779F9
        mixed ^= mixed >> 29
        mixed *= 0xBF58476D1CE4E5B9
        return owner[1:-1][inside], (mixed[inside] >> 40).astype(np.int64) % BUCKETS

    for i, text in enumerate(texts):
        low = f" {(text or '').lower()} "
        for start in range(0, max(1, len(low) - 2), PIECE):
            if start and held:  # two pieces of one text overlap by two characters, so keep them apart
                yield flush()
                rows, parts, held = [], [], 0
            rows.append(i)
            parts.append(low[start : start + PIECE + 2])
            held += len(parts[-1])
            if held >= PIECE:
                yield flush()
                rows, parts, held = [], [], 0
    if parts:
        yield flush()


@dataclass
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray  # one value per language
    log_probability: np.ndarray  # buckets x languages


def train_languages(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model on every row of ``labelled`` (text, lang) with a language.

    What reaches the Spark driver is one count per language and bucket, whatever the size of the corpus.
    Without labelled rows the model knows no language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch["lang"].to_numpy()
            for owner, bucket in _pieces(batch["text"].tolist()):
                for name in set(names[owner]):
                    total = totals.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                    total[:BUCKETS] += np.bincount(bucket[names[owner] == name], minlength=BUCKETS)
            for name, n in zip(*np.unique(names.astype(str), return_counts=True), strict=True):
                totals.setdefault(name, np.zeros(BUCKETS + 1, np.int64))[BUCKETS] += n
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": name, "bucket": used, "n": total[used]})

    counts = (
        labelled.where(F.col("lang").isNotNull())
        .select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
        .mapInPandas(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    matrix = np.zeros((BUCKETS + 1, len(languages)))
    matrix[counts["bucket"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    grams = matrix[:BUCKETS] + smoothing
    prior = matrix[BUCKETS]
    return LanguageModel(languages, np.log(prior / max(prior.sum(), 1)), np.log(grams / grams.sum(axis=0)))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``, judged by its whole ``text`` alone.

    ``score`` is the posterior probability of the predicted language. Null texts, texts
    without letters and every text under an empty model are ``und`` with score 0. Equal
    scores go to the language first in alphabetical order. Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            n = len(batch)
            score = np.tile(known.log_prior, (n, 1))
            seen = np.zeros(n, bool)
            for owner, bucket in _pieces(batch["text"].tolist()):
                seen[owner] = True
                for k in range(len(known.languages)):
                    score[:, k] += np.bincount(owner, known.log_probability[bucket, k], n)
            name = np.full(n, UNDETERMINED, object)
            top = np.zeros(n)
            if known.languages:
                best = score.argmax(axis=1)
                name[seen] = np.array(known.languages, object)[best[seen]]
                top[seen] = 1 / np.exp(score - score.max(axis=1, keepdims=True)).sum(axis=1)[seen]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": name, "score": top})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
        predict, f"doc_id {kind}, lang_pred string, score double"
    )
