"""Benchmark decontamination with spaced seeds.

Fixed masks over a few neighbouring words ignore some positions, so a seed still matches
when a word at an ignored position was replaced. Seeds of the benchmark and of the
documents meet in a join of hashes; around each hit the aligned words are compared.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlake.llm.storage import sized, stored, text_or_empty

# Positions that count are 1. Together the masks hit a run of words whatever single
# position in them was replaced, and most runs with two replaced words.
MASKS = ("11011011", "1110010111", "11001010011")

# Aligned words compared around a hit, and the part of them that must agree.
OVERLAP_WORDS = 13
SIMILARITY = 0.8


def word_hashes(text: Column) -> Column:
    """A hash of every word of a text, without case and punctuation."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _piece(size: int, similarity: float) -> tuple[int, int]:
    """(length, number) of the pieces of a short item, one more than the words that may differ: one piece agrees."""
    number = size - ceil(size * similarity - 1e-9) + 1
    return size // number, number


def _seeds(hashed: DataFrame, *keep: str, pieces: dict[int, Column | None]) -> DataFrame:
    """``at`` and ``seed`` for every mask and piece at every word of ``words``, with the columns ``keep``.

    ``pieces`` has the lengths of pieces, each with the condition that makes a place the beginning of one.
    """
    spread = hashed.select("*", F.posexplode("words").alias("at", "_word"))
    masks = []
    for number, mask in enumerate(MASKS):
        places = [i for i, bit in enumerate(mask) if bit == "1"]
        picked = [F.get("words", F.col("at") + F.lit(i)) for i in places]
        fits = F.col("at") + F.lit(len(mask)) <= F.size("words")
        masks.append(F.when(fits, F.xxhash64(F.lit(number), *picked)))
    for length, begins in pieces.items():
        picked = [F.get("words", F.col("at") + F.lit(i)) for i in range(length)]
        fits = F.col("at") + F.lit(length) <= F.size("words")
        masks.append(F.when(fits if begins is None else fits & begins, F.xxhash64(F.lit(-length), *picked)))
    return spread.select(*keep, "at", F.explode(F.array(*masks)).alias("seed")).where(F.col("seed").isNotNull())


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap_words: int = OVERLAP_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """(doc_id, item_id, start, n_words, n_equal) for every passage that a document shares with a benchmark item.

    A passage counts when, with the item laid over the document in one alignment, some
    ``overlap_words`` neighbouring words (the whole item if it is shorter) agree in at
    least ``similarity`` of their places. ``start`` is the word of the document where the
    laid item begins (words of letters and digits, from 0), ``n_words`` the words compared and ``n_equal`` those
    that agree. Items of fewer than ``overlap_words`` words are found by pieces that no replaced word touches; null texts are empty;
    rows without an id are left out and rows that repeat one give one passage.
    """
    items = stored(
        benchmark.where(F.col("item_id").isNotNull())
        .select("item_id", word_hashes(text_or_empty()).alias("words"))
        .distinct(),
        "benchmark-items",
    )
    size = F.size("words")
    short = [r[0] for r in items.select(size).where((size > 0) & (size < overlap_words)).distinct().collect()]
    begins: dict[int, Column] = {}
    for n in short:
        length, number = _piece(n, similarity)
        here = (size == n) & (F.col("at") % length == 0) & (F.col("at") < length * number)
        begins[length] = begins[length] | here if length in begins else here
    seeds = stored(
        _seeds(items, "item_id", "words", pieces=begins).select("seed", "item_id", F.col("at").alias("item_at"), F.size("words").alias("item_size")).distinct(),
        "benchmark-seeds",
    )
    hashed = docs.where(F.col("doc_id").isNotNull()).select("doc_id", word_hashes(text_or_empty()).alias("words"))
    shift = F.col("at") - F.col("item_at")
    hits = (
        _seeds(hashed, "doc_id", "words", pieces=dict.fromkeys(begins))
        .join(sized(seeds), "seed")
        .select(
            "doc_id",
            "item_id",
            shift.alias("start"),
            F.slice("words", F.greatest(shift, F.lit(0)) + 1, F.col("item_size") + F.least(shift, F.lit(0))).alias("passage"),
        )
        .groupBy("doc_id", "item_id", "start")
        .agg(F.min("passage").alias("passage"))
    )
    item = F.slice("words", F.greatest(-F.col("start"), F.lit(0)) + 1, F.size("passage"))
    equal = F.zip_with("passage", item, lambda a, b: F.when(a == b, 1).otherwise(0))
    total = lambda values: F.aggregate(values, F.lit(0), lambda n, x: n + x)
    width = F.least(F.lit(overlap_words), F.size("words"))
    close = F.exists(
        F.sequence(F.lit(1), F.greatest(F.size("equal") - F.col("width") + 1, F.lit(1))),
        lambda i: total(F.slice("equal", i, F.col("width"))) >= F.col("width") * similarity,
    )
    return (
        hits.join(sized(items), "item_id")
        .select("doc_id", "item_id", "start", equal.alias("equal"), width.alias("width"))
        .where(close)
        .select("doc_id", "item_id", "start", F.size("equal").alias("n_words"), total("equal").alias("n_equal"))
        .groupBy("doc_id", "item_id")
        .agg(F.max_by(F.struct("start", "n_words", "n_equal"), F.struct("n_equal", -F.col("start"))).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )
