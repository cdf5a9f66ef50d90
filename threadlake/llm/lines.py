"""Removal of lines that many documents share.

Line hashes are range-partitioned together with the document and sorted by document and
position, so a line that millions of documents hold is spread over several tasks. What
comes back is a short list of dropped runs per document, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlake.llm.storage import WHITE_SPACE, ascii_lower, sized, stored, text_or_empty

RUN = "struct<start:int,end:int>"


def line_array(text: Column) -> Column:
    """The lines of a text, cut at every line feed; an empty text has one empty line."""
    return F.split(text, "\n", -1)


def _runs(positions: Column) -> Column:
    """Sorted distinct positions as runs of neighbours: array<struct<start, end>>, ends included."""
    before = F.concat(F.array(F.lit(-2)), positions)
    after = F.concat(F.slice(positions, 2, F.size(positions)), F.array(F.lit(-2)))
    starts = F.filter(F.zip_with(positions, before, lambda p, q: F.when(p != q + 1, p)), lambda p: p.isNotNull())
    ends = F.filter(F.zip_with(positions, after, lambda p, q: F.when(p + 1 != q, p)), lambda p: p.isNotNull())
    return F.zip_with(starts, ends, lambda s, e: F.struct(s.alias("start"), e.alias("end")))


def repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, keep: str = "last") -> DataFrame:
    """(doc_id, dropped) for the documents that lose lines: a run-length keep bitmap.

    Lines compare without ASCII white space at their ends and without the case of A-Z. A
    line of at least ``min_chars`` characters found in at least ``min_docs`` documents is dropped
    everywhere but in the document with the largest ``doc_id`` (``keep="last"``) or the
    smallest (``keep="first"``), where all its repeats stay. ``dropped`` lists the dropped runs of
    line numbers from 0, ends included; all other lines are kept. Rows without a doc_id
    are left out; rows that repeat a doc_id count as one document.
    """
    occurrences = stored(
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode(line_array(ascii_lower(text_or_empty()))).alias("line", "content"))
        .select("doc_id", "line", F.trim("content", F.lit(WHITE_SPACE)).alias("content"))
        .where(F.length("content") >= min_chars)
        # Two hashes with different seeds: 128 bits keep different lines apart at any corpus size.
        .select(F.xxhash64("content").alias("h1"), F.xxhash64(F.lit(1), "content").alias("h2"), "doc_id", "line")
        .repartitionByRange("h1", "h2", "doc_id")
        .sortWithinPartitions("h1", "h2", "doc_id", "line")
        .groupBy("h1", "h2", "doc_id")
        .agg(F.collect_set("line").alias("lines")),
        "line-occurrences",
    )
    home = F.max("doc_id") if keep == "last" else F.min("doc_id")
    shared = stored(
        occurrences.groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n"), home.alias("home"))
        .where(F.col("n") >= min_docs)
        .select("h1", "h2", "home"),
        "shared-lines",
    )
    return (
        occurrences.join(sized(shared), ["h1", "h2"])
        .where(F.col("doc_id") != F.col("home"))
        .groupBy("doc_id")
        .agg(_runs(F.array_sort(F.array_distinct(F.flatten(F.collect_list("lines"))))).alias("dropped"))
    )


def kept_lines(text: Column, dropped: Column) -> Column:
    """The lines of ``text`` outside the ``dropped`` runs (null: none dropped), as an array."""
    none = F.array().cast(f"array<{RUN}>")
    runs = F.coalesce(dropped, none)
    edge = lambda at: F.array(F.struct(F.lit(at).alias("start"), F.lit(at).alias("end")))
    lines = line_array(text)
    befores = F.concat(edge(-1), runs)
    afters = F.concat(runs, edge(2**30))
    return F.flatten(
        F.zip_with(
            befores, afters, lambda b, a: F.slice(lines, b["end"] + 2, a["start"] - b["end"] - 1)
        )
    )


def drop_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` with ``text`` reduced to its kept lines, null texts left null, and the columns it had."""
    runs = dropped.select(F.col("doc_id").alias("_id"), F.col("dropped").alias("_dropped"))
    return (
        docs.join(sized(runs), F.col("doc_id") == F.col("_id"), "left")
        .withColumn(
            "text",
            F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(
                F.array_join(kept_lines(F.col("text"), F.col("_dropped")), "\n")
            ),
        )
        .select(*docs.columns)
    )
