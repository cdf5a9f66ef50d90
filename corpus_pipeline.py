"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns what is left of ``docs``; the last one
returns the packed pieces. Stages run on everything their predecessor kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.llm import decontamination, language, lines, packing, similarity
from threadlake.llm.storage import sized, stored
from threadlake.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame, purpose: str) -> DataFrame:
    """``docs`` without the documents whose doc_id is in ``rejected``."""
    return docs.join(sized(stored(rejected.select("doc_id").distinct(), purpose)), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language can be told: empty ones and those without letters."""
    found = language.identify_language(docs, language.train_languages(docs.select("text", "lang")))
    return _without(docs, found.where(F.col("lang_pred") == language.UNDETERMINED), "undetermined")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines that at least three documents share out of all but the last of them."""
    kept = lines.drop_lines(docs, stored(lines.repeated_lines(docs), "dropped-lines"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of each group of near copies."""
    groups = similarity.similar_groups(docs)
    return _without(docs, groups.where(F.col("doc_id") != F.col("component_id")), "near-copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return _without(docs, decontamination.benchmark_overlaps(docs, read_table(spark, root, "benchmark")), "leaks")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Fill training sequences, with the tokenizer in the folder that TOKENIZER_DIR names."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("known languages", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``<root>/documents.parquet``, each written before the next one reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
