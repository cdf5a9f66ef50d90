"""Quality of texts: fixed rules, and a classifier trained on labelled documents.

The rules count words, symbols and repetition over whole texts. The classifier is a
logistic regression over hashed runs of characters and of words; its margin is turned into a
probability on labelled rows that the fit never saw, and scored in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.llm.hashing import mix, text_slices, word_hashes
from threadlake.llm.storage import sized, stored

BUCKETS = 1 << 17

# Labelled documents that the classifier is fitted and calibrated on, at most.
MAX_LABELLED = 6_000

# Tasks that fit the classifier side by side, how often their weights are averaged, and steps in between.
_PARTS, _ROUNDS, _STEPS = 6, 3, 25

# A text stays when its probability of good quality reaches this.
MIN_PROBABILITY = 0.5

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more within their text, and which of these are not the first."""
    order = np.lexsort((hashes, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = same
    twice = again.copy()
    twice[order[:-1]] |= same
    return twice, again


def rule_counts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The values of COUNTS, one row for each text of a slice (see ``text_slices``)."""
    texts = np.arange(len(offsets) - 1)
    upto = lambda marks: np.concatenate([[0], np.cumsum(marks)])
    per_text = lambda marks: np.diff(upto(marks)[offsets])
    hashes, first = word_hashes(offsets, data, fold_case=False)
    n_words = np.diff(first)
    owner = np.repeat(texts, n_words)

    windows = np.zeros(max(len(hashes) - 2, 0), np.uint64)
    for k in range(3):
        windows += hashes[k : k + len(windows)] * np.uint64(2 * k + 1)
    whole = np.flatnonzero(owner[: len(windows)] == owner[2:]) if len(windows) else np.zeros(0, int)
    twice, _ = _repeats(owner[whole], mix(windows[whole]))
    repeated = np.zeros(len(hashes), bool)
    for k in range(3):
        repeated[whole[twice] + k] = True

    space = _SPACE[data]
    breaks = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, offsets]))
    line_of = np.searchsorted(breaks, np.arange(len(data)), "right") - 1
    # A line is told by its bytes and their places, its line feed left out.
    at = (np.arange(len(data)) - breaks[line_of]).astype(np.uint64)
    byte = mix((data.astype(np.uint64) << np.uint64(40)) + at + np.uint64(1)) * (data != 10)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte, dtype=np.uint64)])
    lines = sums[breaks[1:]] - sums[breaks[:-1]]
    filled = np.diff(upto(~space)[breaks]) > 0
    text_of = np.searchsorted(offsets, breaks[:-1], "right") - 1
    _, again = _repeats(text_of[filled], lines[filled])

    characters = ~space & ((data & 0xC0) != 0x80)
    return np.stack(
        [
            n_words,
            per_text(characters),
            per_text(_SYMBOL[data]),
            np.bincount(text_of[filled][again], minlength=len(texts)),
            np.bincount(owner[repeated], minlength=len(texts)),
        ],
        axis=1,
    )


def _grams(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every run of four bytes, every word and every two neighbouring words.

    Half of the buckets belong to the characters and half to the words.
    """
    half = np.uint64(BUCKETS // 2)
    texts = np.arange(len(offsets) - 1)
    owner = np.repeat(texts, np.diff(offsets))
    wide = data.astype(np.uint64)
    runs = sum(wide[k : len(wide) - 3 + k] << np.uint64(8 * k) for k in range(4)) if len(data) > 3 else wide[:0]
    inside = owner[: len(runs)] == owner[3:] if len(runs) else np.zeros(0, bool)
    hashes, first = word_hashes(offsets, data)
    word_owner = np.repeat(texts, np.diff(first))
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    near = word_owner[:-1] == word_owner[1:]
    return (
        np.concatenate([owner[: len(runs)][inside], word_owner, word_owner[:-1][near]]),
        np.concatenate([mix(runs[inside]) % half, half + hashes % half, half + pairs[near] % half]).astype(np.int64),
    )


@dataclass
class QualityModel:
    weights: np.ndarray  # one for each bucket
    intercept: float
    scale: float  # of the margin, and
    shift: float  # what is added, before it becomes a probability

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * margin + self.shift, -500, 500)))


def _margins(model: QualityModel, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    owner, bucket = _grams(offsets, data)
    n = len(offsets) - 1
    # Both kinds of runs count by their share among their own kind.
    words = bucket >= BUCKETS // 2
    out = np.full(n, model.intercept)
    for kind in (words, ~words):
        of = owner[kind]
        out += np.bincount(of, model.weights[bucket[kind]], n) / np.maximum(np.bincount(of, minlength=n), 1)
    return out


def train_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel | None:
    """Fit the classifier on documents (doc_id, text) with a label (doc_id, quality: 1 good, 0 bad).

    At most ``max_labelled`` labelled documents are used, chosen by a hash of their id. A
    quarter of them calibrates the probabilities. With one class only there is nothing to learn: None.
    """
    picked = stored(
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled),
        "quality-labels",
    )

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, offsets, data in text_slices(batch.column(0)):
                owner, bucket = _grams(offsets, data)
                n = len(offsets) - 1
                found, count = np.unique(owner * BUCKETS + bucket, return_counts=True)
                of, place = found // BUCKETS, found % BUCKETS
                kind = of * 2 + (place >= BUCKETS // 2)
                share = count / np.bincount(kind, count, 2 * n)[kind]
                ends = pa.array(np.searchsorted(of, np.arange(n + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (place.astype(np.int32), share)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(start, n), batch.column(2).slice(start, n), *lists], names=["label", "fit", "places", "shares"]
                )

    known = (
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(sized(picked), "doc_id")
        .select("text", "label", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) > 0).alias("fit"))
        .mapInArrow(shares, "label double, fit boolean, places array<int>, shares array<double>")
        .repartition(_PARTS)
    )
    rows = stored(known, "quality-features")
    sizes = {(r["fit"], r["label"]): r["count"] for r in rows.groupBy("fit", "label").count().collect()}
    if len(sizes) < 4:
        return None
    weights = np.zeros(BUCKETS + 1)
    for _ in range(_ROUNDS):
        parts = rows.where("fit").mapInArrow(partial(_descend, weights), "n long, weights binary").collect()
        weights = np.average([np.frombuffer(p["weights"]) for p in parts], axis=0, weights=[p["n"] for p in parts])
    held_out = np.array(rows.where("not fit").mapInArrow(partial(_held_out_margins, weights), "margin double, label double").collect())
    return QualityModel(weights[:-1], float(weights[-1]), *_calibrate(*held_out.T))


def _sparse(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(label of each row; row, place and share of each feature), with a last feature that every row has."""
    table = pa.Table.from_batches(batches)
    label = table["label"].to_numpy()
    every = np.arange(len(label))
    row = np.repeat(every, pc.list_value_length(table["places"]).to_numpy())
    place, share = (pc.list_flatten(table[name]).to_numpy() for name in ("places", "shares"))
    return label, *map(np.concatenate, ((row, every), (place, np.full(len(label), BUCKETS)), (share, np.ones(len(label)))))


def _descend(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Improve the weights on the rows of one task, by gradient steps whose size adapts to each feature."""
    batches = list(batches)
    if not batches:
        return
    label, row, place, share = _sparse(batches)
    weights = weights.copy()
    seen = np.full(len(weights), 1e-12)
    balance = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))
    for _ in range(_STEPS):
        margin = np.bincount(row, weights[place] * share, len(label))
        error = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - label) * balance
        slope = np.bincount(place, error[row] * share, len(weights))
        seen += slope**2
        weights -= slope / np.sqrt(seen)
    yield pa.RecordBatch.from_pydict({"n": [len(label)], "weights": [weights.tobytes()]})


def _held_out_margins(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label, row, place, share = _sparse([batch])
        yield pa.RecordBatch.from_pydict({"margin": np.bincount(row, weights[place] * share, len(label)), "label": label})


def _calibrate(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn margins into log odds, by Newton's method on slightly softened labels."""
    good = label.sum()
    target = np.where(label == 1, (good + 1) / (good + 2), 1 / (len(label) - good + 2))
    x = np.stack([margin, np.ones(len(margin))])
    found = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(found @ x, -500, 500)))
        curve = (x * (p * (1 - p))) @ x.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, x @ (p - target) + 1e-6 * found)
        found -= step / max(1.0, np.abs(step).max())
    return float(found[0]), float(found[1])


def judge_quality(
    docs: DataFrame,
    model: QualityModel | None,
    min_probability: float = MIN_PROBABILITY,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
) -> DataFrame:
    """Counts, rule outcome and verdict for every row of ``docs`` (doc_id, text), from its whole text.

    Returns doc_id, n_words (between ASCII white space), word_chars (code points in them),
    n_symbols (characters of ``#*$%&|<>``), n_dup_lines (lines with a word, equal to an earlier one),
    n_repeat_words (words within runs of three words that occur again), base_failed (fewer than ``min_words``
    words or more than ``max_repeated_percent`` repeated ones), probability of good quality and
    kept. Null texts are empty and fail. Repeated rows stay repeated. Without a model the rules alone decide.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for start, offsets, data in text_slices(batch.column(1)):
                counts = rule_counts(offsets, data)
                n = len(counts)
                likely = known.probability(_margins(known, offsets, data)) if known else np.ones(n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, n), *(pa.array(c, pa.int64()) for c in counts.T), pa.array(likely)],
                    names=["doc_id", *COUNTS, "probability"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return (
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .mapInArrow(judge, f"doc_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, probability double")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= min_probability))
    )
