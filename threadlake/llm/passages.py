"""Removal of byte strings that already occurred earlier in the corpus, with suffix arrays.

Equal strings of ``size`` bytes hold the same anchor: the 32 bytes among them with the
smallest hash. Each anchor with its context, all strings that it stands for, is a row; rows
meet by anchor. Occurrences with an equal context are repeats of the first one as a
whole. Where contexts differ, as at the ends of a shared passage, their suffixes are sorted
and neighbours with a common prefix of ``size`` bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from threadlake.llm.hashing import prefix_hashes, span_hashes, text_slices
from threadlake.llm.storage import stored
from threadlake.llm.suffixes import common_prefixes, suffix_array

REPEAT_BYTES = 100
ANCHOR_BYTES = 32

# Bytes of context sorted together; one anchor's contexts always are.
_BLOCK = 1 << 20

# Low bits of a packed value that hold a position; the rest orders anchors.
_PLACE = np.uint64((1 << 32) - 1)


def _anchors(offsets: np.ndarray, data: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """(text, anchor hash, context hash, start in text, bytes) of every anchor of some texts."""
    starts = np.arange(len(data))
    owner = np.searchsorted(offsets, starts, "right") - 1
    begins = np.flatnonzero(starts + size <= offsets[owner + 1])
    if not len(begins):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    prefix = prefix_hashes(data)
    grams = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = span_hashes(prefix, grams, grams + ANCHOR_BYTES)
    least = (hashes & ~_PLACE) | grams.astype(np.uint64)
    width, reach = size - ANCHOR_BYTES + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
    place = (least[begins] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.append(first[1:], len(place)) - 1
    low, high = begins[first], begins[last] + size
    text = owner[low]
    return text, hashes[place[first]].view(np.int64), span_hashes(prefix, low, high).view(np.int64), low - offsets[text], high - low


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every run of true values."""
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def _repeats(contexts: list[bytes], rank: np.ndarray, starts: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
    """(context, first byte, end) of the strings of ``size`` bytes that a lower-ranked context or earlier start has too.

    ``rank`` orders the documents and ``starts`` the places of the contexts in them.
    """
    text = np.frombuffer(b"".join(contexts), np.uint8)
    lengths = np.array([len(c) for c in contexts])
    ends = np.cumsum(lengths)
    order = suffix_array(text, size)
    of = np.searchsorted(ends, order, "right")
    inside = order + size <= ends[of]
    order, of = order[inside], of[inside]
    fresh = common_prefixes(text, order, size) < size
    group = np.cumsum(fresh) - 1
    place = starts[of] + order - (ends - lengths)[of]
    by_age = np.lexsort((place, rank[of], group))
    later = np.ones(len(order), bool)
    later[by_age[np.concatenate([[True], np.diff(group[by_age]) > 0])]] = False
    flags = np.zeros(len(text) + 1, bool)
    flags[order[later]] = True
    for a, b in zip(*_runs(flags), strict=True):
        context = int(np.searchsorted(ends, a, "right"))
        begin = int(ends[context] - lengths[context])
        yield context, int(a) - begin, int(b) - begin + size


def repeated_passages(docs: DataFrame, size: int = REPEAT_BYTES) -> DataFrame:
    """(doc_id, removed) for the documents that hold repeated strings.

    A byte of the UTF-8 text is removed when some string of ``size`` bytes covers it that
    also starts earlier: in a document with a smaller doc_id, or further up in the same one.
    ``removed`` lists the maximal runs of removed bytes as (start, end), ends excluded. Null texts are empty. Rows without a
    doc_id are left out; rows that repeat a doc_id count once, and must have the same text.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.col("text").cast("string").alias("text"))
    key = docs.schema["doc_id"]
    long = lambda *names: [T.StructField(n, T.LongType()) for n in names]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_slices(batch.column(1)):
                text, *columns = _anchors(offsets, data, size)
                ids = batch.column(0).take(pa.array(text + first))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=anchor_schema.names)

    anchor_schema = T.StructType([key, *long("anchor", "context", "start", "length")])
    by_age = W.partitionBy("anchor").orderBy("context", "doc_id", "start")
    anchor = W.partitionBy("anchor")
    # Whether the row before has the same values; with all three equal, it is the same place of a repeated row.
    as_before = lambda name: F.coalesce(F.lag(name).over(by_age) == F.col(name), F.lit(False))
    met = stored(
        docs.mapInArrow(find, anchor_schema)
        .withColumn("repeat", as_before("context"))
        .withColumn("again", F.col("repeat") & as_before("doc_id") & as_before("start"))
        .withColumn("mixed", F.min("context").over(anchor) != F.max("context").over(anchor))
        .where("(repeat or mixed) and not again")
        .drop("context", "mixed", "again"),
        "anchors",
    )
    whole = met.where("repeat").select("doc_id", "start", (F.col("start") + F.col("length")).alias("end"))
    wanted = met.where("not repeat").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "length")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text = batch.column(1)[row].as_py().encode()
                places = batch.column(2)[row].as_py()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([row] * len(places))),
                        pa.array([p["anchor"] for p in places], pa.int64()),
                        pa.array([p["start"] for p in places], pa.int64()),
                        pa.array([text[p["start"] : p["start"] + p["length"]] for p in places], pa.binary()),
                    ],
                    names=context_schema.names,
                )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def compare(table: pa.Table) -> pa.RecordBatch:
            ids = table["doc_id"].combine_chunks()
            rank = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1]
            starts = table["start"].to_numpy()
            # Repeated rows bring the same places again.
            once = np.unique(np.stack([rank, starts]), axis=1, return_index=True)[1]
            table, ids, rank, starts = table.take(pa.array(once)), ids.take(pa.array(once)), rank[once], starts[once]
            found = np.array(list(_repeats(table["bytes"].to_pylist(), rank, starts, size)), np.int64).reshape(-1, 3)
            begin = starts[found[:, 0]]
            return pa.RecordBatch.from_arrays(
                [ids.take(pa.array(found[:, 0])), pa.array(begin + found[:, 1]), pa.array(begin + found[:, 2])],
                names=span_schema.names,
            )

        for batch in batches:
            held.append(batch)
            if sum(b.column(3).nbytes for b in held) < _BLOCK:
                continue
            table = pa.Table.from_batches(held)
            anchors = table["anchor"].to_numpy()
            cut_at = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
            if cut_at:
                yield compare(table.slice(0, cut_at))
                held = table.slice(cut_at).to_batches()
        if held:
            yield compare(pa.Table.from_batches(held))

    context_schema = T.StructType([key, *long("anchor", "start"), T.StructField("bytes", T.BinaryType())])
    span_schema = T.StructType([key, *long("start", "end")])
    partial = (
        docs.join(wanted, "doc_id")
        .mapInArrow(cut, context_schema)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(sort, span_schema)
    )
    reach = W.partitionBy("doc_id").orderBy("start", "end")
    before = F.max("end").over(reach.rowsBetween(W.unboundedPreceding, -1))
    return (
        whole.union(partial)
        .withColumn("opens", (before.isNull() | (before < F.col("start"))).cast("long"))
        .withColumn("run", F.sum("opens").over(reach.rowsBetween(W.unboundedPreceding, 0)))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )


def remaining_bytes(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """(doc_id, removed, rest) for every document: its UTF-8 bytes outside the removed runs.

    ``rest`` is binary, as a run may begin or end inside a character.
    """
    data = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "utf-8")
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    runs = F.coalesce("removed", none)
    # Kept pieces lie between the end of one run and the start of the next.
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(runs, lambda r: r["end"]))
    ends = F.concat(F.transform(runs, lambda r: r["start"]), F.array(F.octet_length("data").cast("long")))
    piece = lambda b, e: F.hex(F.substring(F.col("data"), (b + 1).cast("int"), (e - b).cast("int")))
    rest = F.unhex(F.array_join(F.zip_with(begins, ends, piece), ""))
    return docs.select("doc_id", data.alias("data")).join(removed, "doc_id", "left").select(
        "doc_id", runs.alias("removed"), F.when(F.size(runs) == 0, F.col("data")).otherwise(rest).alias("rest"), F.octet_length("data").alias("n_bytes")
    )
