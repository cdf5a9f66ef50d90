"""Exact Jaccard join of documents over their word n-grams, and the groups its links form.

The universe of shingles is cut into segments, so many for each band of set sizes that two
similar sets must agree in at least one segment, or differ there by one shingle only.
Every document is indexed by the content of its segments and, where that is cheaper, by their
one-deletion neighbourhoods. Documents that meet in the index are compared: first each with one
of those it meets, by parity sketches that never rule out a similar pair and then exactly, and then all that are
still in different groups, where only links that join two groups leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from threadlake.llm.hashing import mix, shingle_sets
from threadlake.llm.storage import sized, stored
from threadlake.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Ratio between the largest and the smallest set of one band.
_BAND = 1.4

# Members of a bucket compared by one task; larger buckets are cut into blocks of this size.
_BLOCK = 4096
_BLOCK_SHINGLES = 1_000_000

# Bits, at most, of the sketches that tell which members of a bucket may be similar.
_SKETCH_BITS = 4096

# Sets that one numpy step compares with another set.
_ROWS_AT_ONCE = 1024


class Segments:
    """How many segments each size band has, and which bands index one-deletion neighbourhoods."""

    def __init__(self, similarity: float):
        self.similarity = similarity
        self.slack = (1 - similarity) / (1 + similarity)
        tops = [1]
        while tops[-1] < 1 << 40:
            tops.append(max(tops[-1] + 1, int(tops[-1] * _BAND)))
        self.tops = np.array(tops)  # the largest size in each band

    def differences(self, size: int, band: int) -> int:
        """The most shingles in which a set and a similar one, both within the band's top, differ."""
        largest = min(int(self.tops[band]), int(size / self.similarity + 1e-9))
        return int(self.slack * (size + largest) + 1e-9)

    @cache
    def allocation(self, band: int) -> tuple[int, bool]:
        """(number of segments, whether neighbourhoods are indexed) at the lower estimated cost.

        There are enough segments that a set leaves too many of them empty less than once in
        10**10 sets. The cost is the number of index entries, plus the chance meetings of
        sets in small segments.
        """
        top = int(self.tops[band])
        low = max(1, int(top / _BAND * self.similarity))
        best = (float("inf"), 1, False)
        for neighbours in (False, True):
            needed = {s: self.differences(s, band) // (1 + neighbours) for s in (low, top)}
            count = max(needed.values()) + 1
            while any(self._shortage(count, n, s) > -23 for s, n in needed.items() if n):
                count += max(1, count // 50)
            content = top / count - neighbours
            cost = count + neighbours * top + 20 * count * 2.0 ** -max(content, -5)
            best = min(best, (cost, count, neighbours))
        return best[1], best[2]

    @staticmethod
    def _shortage(count: int, filled: int, size: int) -> float:
        """Logarithm of a bound on the chance that ``size`` shingles fill at most ``filled`` segments."""
        choose = lgamma(count + 1) - lgamma(filled + 1) - lgamma(count - filled + 1)
        return choose + size * log(filled / count)

    def index(self, shingles: np.ndarray, seed: int) -> tuple[list[np.ndarray], bool]:
        """Index entries of a set, and whether too many of its segments were empty to promise every partner."""
        size = len(shingles)
        own = int(np.searchsorted(self.tops, size))
        entries, short = [], False
        for band in (own, own + 1):
            if band > own and int(size / self.similarity + 1e-9) <= self.tops[own]:
                continue
            count, neighbours = self.allocation(band)
            spread = mix(shingles + np.uint64(seed * 977 + 1))
            segment = ((spread >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            order = np.argsort(segment, kind="stable")
            segment, spread = segment[order], mix(spread[order])
            starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
            sizes = np.diff(np.append(starts, size))
            content = np.add.reduceat(spread, starts)
            place = mix(segment[starts] + np.uint64(band << 40))
            entries.append(mix(content + place))
            if neighbours:
                rest = np.repeat(sizes > 1, sizes)
                entries.append(mix(np.repeat(content + place, sizes)[rest] - spread[rest]))
            units = np.minimum(sizes, 1 + neighbours).sum()
            short |= bool(units <= self.differences(size, band))
        return entries, short


def _parity(shingles: np.ndarray) -> bytes:
    """One bit per hash value, set when an odd number of shingles has it; twice as many bits as shingles at least."""
    bits = max(64, 1 << int(2 * len(shingles) - 1).bit_length()) if len(shingles) else 64
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _fold(sketch: bytes, size: int) -> np.ndarray:
    """A parity sketch reduced to ``size`` bytes."""
    words = np.frombuffer(sketch, np.uint8)
    return np.bitwise_xor.reduce(words.reshape(-1, size), axis=0) if len(words) > size else words


def shingle_index(docs: DataFrame, n_words: int, similarity: float) -> DataFrame:
    """Per row of ``docs``: doc_id, size of its shingle set, two sums that identify the set, sketch and index entries."""
    schema = T.StructType(
        [docs.schema["doc_id"]]
        + [T.StructField(n, T.LongType()) for n in ("size", "sum1", "sum2")]
        + [T.StructField("sketch", T.BinaryType()), T.StructField("entries", T.ArrayType(T.LongType()))]
        + [T.StructField("short", T.BooleanType())]
    )

    def scan(seed: int):
        def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            segments = Segments(similarity)
            for batch in batches:
                rows = []
                for shingles in shingle_sets(batch.column(1), n_words):
                    entries, short = segments.index(shingles, seed) if len(shingles) else ([], False)
                    sums = shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)
                    flat = np.concatenate(entries).view(np.int64) if entries else np.zeros(0, np.int64)
                    rows.append((len(shingles), *(int(s.astype(np.int64)) for s in sums), _parity(shingles), flat, short))
                columns = list(zip(*rows, strict=True)) or [()] * 6
                lengths = np.cumsum([0] + [len(e) for e in columns[4]])
                flat = np.concatenate(columns[4]) if rows else np.zeros(0, np.int64)
                arrays = [pa.array(c, t) for c, t in zip(columns[:4], [pa.int64()] * 3 + [pa.binary()], strict=True)]
                entries = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(flat))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *arrays, entries, pa.array(columns[5], pa.bool_())], names=schema.names
                )

        return index

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    seed = 0
    while True:
        found = stored(texts.mapInArrow(scan(seed), schema), "shingle-index")
        # Practically never: another seed fills the segments of the set in question differently.
        if found.where("short").isEmpty():
            return found.drop("short")
        seed += 1


def _may_link(pairs: DataFrame, index: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) whose sizes and sketches leave room for the similarity."""
    slack = (1 - similarity) / (1 + similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            columns = [batch.column(i).to_pylist() for i in range(2, 6)]
            for size_a, size_b, a, b in zip(*columns, strict=True):
                size = min(len(a), len(b))
                apart = int(np.bitwise_count(_fold(a, size) ^ _fold(b, size)).sum())
                keep.append(max(apart, abs(size_a - size_b)) <= slack * (size_a + size_b) + 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: index.select(
        F.col("doc_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("sketch").alias(f"sketch_{name}")
    )
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b")
        .mapInArrow(compare, pairs.select("a", "b").schema)
    )


def _links(pairs: DataFrame, docs: DataFrame, n_words: int, similarity: float) -> DataFrame:
    """The pairs (a, b) that reach the similarity, by their whole shingle sets."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            sets = (shingle_sets(batch.column(i), n_words) for i in (2, 3))
            for a, b in zip(*sets, strict=True):
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(both >= similarity * (len(a) + len(b) - both) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: docs.select(F.col("doc_id").alias(name), F.col("text").cast("string").alias(f"text_{name}"))
    involved = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair-documents")
    docs = docs.join(sized(involved), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return stored(
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(verify, pairs.select("a", "b").schema),
        "links",
    )


def _one_bucket_per_set(members: DataFrame, more_than: int) -> DataFrame:
    """(entry, n): buckets with members of different groups, one for each set of ``n`` members, if ``n`` is above ``more_than``."""
    # Members are told by the sum of their hashes, in two halves that cannot overflow.
    member = F.xxhash64("doc_id")
    who = F.struct(F.sum(F.shiftright(member, 32)), F.sum(member.bitwiseAND(F.lit(0xFFFFFFFF))))
    return (
        members.groupBy("entry")
        .agg(F.min("group").alias("g1"), F.max("group").alias("g2"), F.count(F.lit(1)).alias("n"), who.alias("who"))
        .where((F.col("g1") < F.col("g2")) & (F.col("n") > more_than))
        .groupBy("who", "n")
        .agg(F.min("entry").alias("entry"))
        .select("entry", "n")
    )


def _block_pairs(members: DataFrame, blocks: Column) -> DataFrame:
    """``members`` dealt into blocks, each row once for every pair (low, high) of blocks that its own is in."""
    return (
        members.withColumn("blocks", F.ceil(blocks))
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )


def _close_members(buckets: DataFrame, similarity: float) -> DataFrame:
    """(entry, doc_id, group, size) of the members whose sketch leaves room for a similar one from another group.

    ``buckets`` has these columns and low, high, block and sketch. What leaves the task grows with the members, not with their pairs.
    """
    slack = (1 - similarity) / (1 + similarity)
    kept = ["entry", "doc_id", "group", "size"]

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        block, size, group = (table[name].to_numpy() for name in ("block", "size", "group"))
        sketches = table["sketch"].to_pylist()
        width = min(_SKETCH_BITS // 8, min(map(len, sketches)))
        sketch = np.stack([_fold(s, width) for s in sketches]).view(np.uint64)
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        close = np.zeros(len(size), bool)
        for i in left:
            others = right[right > i] if low == high else right
            others = others[group[others] != group[i]]
            room = slack * (size[others] + size[i]) + 1e-9
            others, room = others[(near := np.abs(size[others] - size[i]) <= room)], room[near]
            for at in range(0, len(others), _ROWS_AT_ONCE):
                some = others[at : at + _ROWS_AT_ONCE]
                hit = some[np.bitwise_count(sketch[some] ^ sketch[i]).sum(axis=1) <= room[at : at + _ROWS_AT_ONCE]]
                close[hit] = True
                close[i] |= len(hit) > 0
        return table.select(kept).filter(pa.array(close))

    schema = T.StructType([buckets.schema[name] for name in kept])
    return buckets.groupBy("entry", "low", "high").applyInArrow(compare, schema).distinct()


def _with_shingles(docs: DataFrame, n_words: int) -> DataFrame:
    """(doc_id, shingles): the shingle set of every row as bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(1), n_words)], pa.large_binary()).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["doc_id", "shingles"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("shingles", T.BinaryType())])
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(read, schema)


def _shared_bits(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits per set, one bit for each shingle that two or more of the sets have."""
    of = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1
    shared = count[place] > 1
    bits = np.zeros((len(sets), -(-max(int((count > 1).sum()), 1) // 64)), np.uint64)
    at = number[place[shared]].astype(np.uint64)
    np.bitwise_or.at(bits, (of[shared], (at >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (at & np.uint64(63)))
    return bits


def _bucket_links(buckets: DataFrame, similarity: float) -> DataFrame:
    """Links that join the groups which meet in a bucket: as few as join them all, not all pairs.

    ``buckets`` has entry, low, high (the two blocks compared), block, doc_id, group and shingles. The whole sets are compared
    inside the task, a row of one block with all rows of the other at once.
    """
    kind = buckets.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        block = table["block"].to_numpy()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]
        size = np.array(list(map(len, sets)))
        bits = _shared_bits(sets)
        group = table["group"].to_numpy().copy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        found = []
        for i in left:
            others = right[right > i] if low == high else right
            others = others[group[others] != group[i]]
            smaller, larger = np.minimum(size[others], size[i]), np.maximum(size[others], size[i])
            others = others[smaller >= similarity * larger - 1e-9]
            for at in range(0, len(others), _ROWS_AT_ONCE):
                some = others[at : at + _ROWS_AT_ONCE]
                both = np.bitwise_count(bits[some] & bits[i]).sum(axis=1, dtype=np.int64)
                for j in some[both >= similarity * (size[some] + size[i] - both) - 1e-9]:
                    if group[j] != group[i]:
                        found.append((i, j))
                        group[group == group[j]] = group[i]
        ids = table["doc_id"].combine_chunks()
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})

    return buckets.groupBy("entry", "low", "high").applyInArrow(compare, schema)


def similar_groups(docs: DataFrame, n_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    A document's set holds its distinct runs of ``n_words`` words (see ``shingle_sets``).
    Two documents link when the Jaccard similarity of their sets is at least
    ``similarity``; ``component_id`` is the smallest doc_id reachable over links. Documents
    without words link with nothing. Rows without a doc_id are left out; rows that repeat
    a doc_id with one text count once.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    index = shingle_index(docs, n_words, similarity)
    # Documents with equal sets link with each other; only the first stands for them below.
    same = ["size", "sum1", "sum2"]
    first = index.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    members = stored(
        index.select("doc_id", *same).distinct().join(first, same, "left").select("doc_id", "size", "first"), "set-members"
    )
    leaders = index.join(sized(members.where(F.col("doc_id") == F.col("first")).select("doc_id").distinct()), "doc_id", "left_semi")

    entry = W.partitionBy("entry")
    buckets = stored(
        leaders.select("doc_id", F.explode("entries").alias("entry"))
        .withColumn("n", F.count(F.lit(1)).over(entry))
        .where("n > 1")
        .withColumn("center", F.min("doc_id").over(entry)),
        "buckets",
    )
    # First every member against the smallest of its bucket: groups of near copies join up here.
    starred = stored(
        buckets.where(F.col("center") < F.col("doc_id"))
        .select(F.col("center").alias("a"), F.col("doc_id").alias("b"))
        .distinct(),
        "starred-pairs",
    )
    links = _links(stored(_may_link(starred, index, similarity), "star-candidates"), docs, n_words, similarity)
    grouped = stored(connected_components(links), "star-groups").toDF("doc_id", "group")

    # Then members that are still in different groups, one bucket for each set of members.
    labelled = buckets.join(sized(grouped), "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    labelled = labelled.select("entry", "doc_id", "group")
    mixed = stored(_one_bucket_per_set(labelled, more_than=2), "mixed-buckets")
    sketches = index.select("doc_id", "size", "sketch").dropDuplicates(["doc_id"])
    sketched = _block_pairs(labelled.join(sized(mixed), "entry"), F.col("n") / _BLOCK).join(sketches, "doc_id")
    close = stored(_close_members(sketched, similarity), "close-members")
    # Whole sets are heavy: they join last, and only where sketches cannot tell members apart.
    chosen = close.join(sized(stored(_one_bucket_per_set(close, more_than=1), "close-buckets")), "entry")
    weight = close.groupBy("entry").agg(F.sum("size").alias("n_shingles"))
    blocks = F.greatest(F.col("n") / _BLOCK, F.col("n_shingles") / _BLOCK_SHINGLES)
    involved = stored(chosen.select("doc_id").distinct(), "compared-documents")
    sets = stored(_with_shingles(docs.join(sized(involved), "doc_id", "left_semi").dropDuplicates(["doc_id"]), n_words), "compared-sets")
    compared = (
        _block_pairs(chosen.join(weight, "entry"), blocks)
        .join(sets, "doc_id")
        .select("entry", "low", "high", "block", "doc_id", "group", "shingles")
    )
    more = stored(_bucket_links(compared, similarity), "crossing-links")
    groups = stored(connected_components(links.union(more)), "groups").toDF("first", "component_id")
    return members.join(sized(groups), "first", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "first", "doc_id").alias("component_id")
    )
