"""Exact copies by progressive refinement: length, then a hash of the beginning, then the whole text.

Only rows whose group still has company go to the next, dearer step, so whole texts are
hashed only where shorter evidence cannot tell documents apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlake.llm.storage import WHITE_SPACE, sized, stored, text_or_empty

PREFIX_CHARS = 256


def without_white_space(text: Column) -> Column:
    """``text`` without ASCII white space: the form in which copies are compared."""
    return F.translate(text, WHITE_SPACE, "")


def exact_copies(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """(doc_id, keep_id, group_size) for every document.

    Documents are copies when their texts are equal without ASCII white space; null counts as empty.
    ``keep_id`` is the copy with the longest original text, then the smallest
    ``doc_id``. ``doc_id`` is the key: rows without one are left out, and a repeated one
    counts as a copy but gives one row.
    """
    text = text_or_empty()
    bare = without_white_space(text)
    named = docs.where(F.col("doc_id").isNotNull())
    keys = stored(
        named.select("doc_id", F.length(text).alias("chars"), bare.alias("bare")).select(
            "doc_id",
            "chars",
            F.length("bare").alias("size"),
            F.xxhash64(F.substring("bare", 1, prefix_chars)).alias("head"),
        ),
        "copy-keys",
    )
    # Counting first by length, then by length and beginning, combines on the map side.
    lengths = keys.groupBy("size").count().where("count > 1").select("size")
    heads = (
        keys.join(lengths, "size", "left_semi").groupBy("size", "head").count().where("count > 1").select("size", "head")
    )
    suspects = stored(keys.join(heads, ["size", "head"], "left_semi").select("doc_id", "chars"), "copy-suspects")
    hashed = stored(
        named.select("doc_id", text.alias("text"))
        .join(sized(suspects.select("doc_id").distinct()), "doc_id", "left_semi")
        .select("doc_id", F.length("text").alias("chars"), F.unhex(F.sha2(without_white_space(F.col("text")), 256)).alias("digest")),
        "copy-digests",
    )
    groups = (
        hashed.groupBy("digest")
        .agg(
            F.min_by("doc_id", F.struct(-F.col("chars"), "doc_id")).alias("keep_id"),
            F.count(F.lit(1)).alias("group_size"),
        )
        .where("group_size > 1")
    )
    copies = hashed.join(groups, "digest").select("doc_id", "keep_id", "group_size")
    return (
        keys.select("doc_id")
        .join(copies, "doc_id", "left")
        .groupBy("doc_id")
        .agg(F.min("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
        .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))
    )
