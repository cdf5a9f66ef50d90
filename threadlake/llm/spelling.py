"""Spelling variants: words one edit apart, each with the frequent form it most likely stands for.

Two words one edit apart share their first half or their last half, so words meet in groups
by half. A group's words become padded matrices of code points, one aligned at the
beginnings and one at the ends, whose blocks are compared pair by pair: the common beginning and the common end of
two words together reach the longer length less one exactly when one edit parts them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.llm.storage import sized, stored

# Runs of Latin letters, accented ones included, in which A-Z are in lower case already.
_LETTER_RUN = re.compile("[a-zÀ-ÿ]+")

MIN_CHARS = 7
MIN_COUNT = 2

# How many times as frequent as a word its form is at least.
DOMINANCE = 10

# Words on one side of a matrix comparison.
_TILE = 128

# Words of one group that one task compares with each other; larger groups are cut into blocks.
_BLOCK = 4096

# Rows that one task compares, about.
_PORTION = 60_000


# Distinct words that one task counts before it passes the counts on.
_COUNTED_AT_ONCE = 500_000


def letter_runs(text: str | None) -> list[str]:
    """The words of a text: its runs of Latin letters, with A-Z in lower case."""
    # Bytes know no other letters than A-Z.
    return _LETTER_RUN.findall((text or "").encode("utf-8", "replace").lower().decode())


def count_words(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the words of all ``docs`` (text) with at least ``min_chars`` letters and ``min_count`` occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            kept = {word: n for word, n in found.items() if len(word) >= min_chars}
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update(letter_runs(text.as_py()))
                if len(found) > _COUNTED_AT_ONCE:
                    yield passed_on()
        yield passed_on()

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _halves(words: DataFrame) -> DataFrame:
    """``words`` under the keys of their halves: by beginning and by end, as the longer and as the shorter of a pair."""
    keys = []
    for more in (0, 1):
        longer = F.length("word") + more
        half = F.floor(longer / 2).cast("int")
        keys += [F.struct(longer.alias("longer"), F.lit(True).alias("front"), F.substring(F.col("word"), F.lit(1), half).alias("half"))]
        keys += [F.struct(longer.alias("longer"), F.lit(False).alias("front"), F.substring(F.col("word"), -half, half).alias("half"))]
    return words.select("word", "n", F.inline(F.array(*keys)))


def _matrices(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths of words and their code points, padded behind the end, read forwards and backwards."""
    size = np.array([len(w) for w in words])
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    codes = codes.astype(np.min_scalar_type(int(codes.max())))
    ends = np.cumsum(size)
    row = np.repeat(np.arange(len(words)), size)
    at = np.arange(len(codes)) - np.repeat(ends - size, size)
    front = np.zeros((len(words), int(size.max()) + 1), codes.dtype)
    back = front.copy()
    front[row, at] = codes
    back[row, size[row] - 1 - at] = codes
    return size, front, back


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each two rows, which differ."""
    return (left != right).argmax(axis=1)


def _compare(table: pa.Table) -> pa.Table:
    """Pairs of words one edit apart within the groups of ``table``, once in each direction."""
    table = table.sort_by([(name, "ascending") for name in ("longer", "front", "half", "low", "high")])
    words = table["word"].to_pylist()
    size, front, back = _matrices(words)
    longer, by_front = table["longer"].to_numpy(), table["front"].to_numpy(zero_copy_only=False)
    block, low, high = (table[name].to_numpy() for name in ("block", "low", "high"))
    half = table["half"].combine_chunks().dictionary_encode().indices.to_numpy()
    keys = np.stack([longer, by_front, half, low, high])
    group = np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))])
    last = np.searchsorted(group, group, "right")
    found = []
    for i in range(0, len(words), _TILE):
        a = slice(i, i + _TILE)
        for j in range(i, int(last[min(i + _TILE, len(words)) - 1]), _TILE):
            b = slice(j, j + _TILE)
            near = (group[a, None] == group[None, b]) & (np.maximum(size[a, None], size[None, b]) == longer[a, None])
            # Words of one block meet where the block stands alone.
            near &= (block[a, None] != block[None, b]) | (low[a] == high[a])[:, None]
            if i == j:
                near &= np.tri(*near.shape, -1, dtype=bool).T
            x, y = np.nonzero(near)
            x, y = x + i, y + j
            begin, end = _common(front[x], front[y]), _common(back[x], back[y])
            # Pairs that share the first half are found there.
            one_edit = (begin + end >= longer[x] - 1) & (by_front[x] | (begin < longer[x] // 2))
            found.append(np.stack([x[one_edit], y[one_edit]]))
    pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), int)
    one, other = np.concatenate([pairs, pairs[::-1]], axis=1)
    return pa.table({"word": table["word"].take(one), "near": table["word"].take(other), "near_n": table["n"].take(other)})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two rows of ``words`` (word, n; distinct words) that differ by one code point.

    One code point is inserted, deleted or replaced. Each pair comes in both directions.
    Words have at least two code points.
    """
    keyed = _halves(words)
    key = ["longer", "front", "half"]
    hot = stored(keyed.groupBy(*key).count().where(F.col("count") > _BLOCK), "large-word-groups")
    blocks = F.coalesce(F.ceil(F.col("count") / _BLOCK), F.lit(1))
    tiles = (
        keyed.join(sized(hot), key, "left")
        .withColumn("block", F.pmod(F.xxhash64("word"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("word", "n", *key, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    portions = max(1, -(-4 * words.count() // _PORTION))
    return tiles.groupBy(F.pmod(F.xxhash64(*key, "low", "high"), F.lit(portions)).alias("portion")).applyInArrow(
        _compare, "word string, near string, near_n long"
    )


def spelling_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every row of ``words`` (word, n), as ``count_words`` returns them.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them (ties:
    first in code-point order) if it is ``dominance`` times as frequent as the word, else null.
    ``root`` is where the forms lead, each from the one before; a word without a form is its own.
    Words are distinct and have two code points or more; null words are left out.
    """
    counted = stored(words.where(F.col("word").isNotNull()), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near")))
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    chosen = F.col("best.less") * -1 >= F.col("n") * dominance
    formed = stored(
        counted.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(chosen, F.col("best.near")).alias("form"),
            F.when(chosen, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each form is ``dominance`` times as frequent as the last, which bounds the steps; every round doubles those taken.
    steps = log10(max(formed.agg(F.max("n")).first()[0] or 1, 1)) / log10(dominance)
    roots = formed.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    reach = 1
    while reach < steps:
        roots = stored(roots, "word-roots")
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(sized(ahead), "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        reach *= 2
    return formed.join(sized(stored(roots, "word-roots")), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )
