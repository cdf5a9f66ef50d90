"""The corpus operators applied to the ``documents``, ``pages`` and ``benchmark`` tables of a lake.

Each function takes (spark, root) and reads the tables stored as ``<root>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.llm import alignment, content, copies, decontamination, language, lines, packing, passages, personal, quality, similarity, urls
from threadlake.llm.storage import sized, stored, text_or_empty
from threadlake.sources.tables import read_table

DOCUMENTS = "documents"
PAGES = "pages"
BENCHMARK = "benchmark"
LABELS = "labels"

# Site rules of the URL report; the longest that fits a URL decides.
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, from a model trained on four fifths of the labelled ones.

    ``held_out`` marks the fifth of the documents that training never saw.
    """
    docs = read_table(spark, root, DOCUMENTS)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train_languages(docs.where(~held_out).select("text", "lang"))
    return language.identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by site rules first and unwanted host words next."""
    pages = read_table(spark, root, PAGES).select("page_id", "url")
    return urls.judge_urls(pages, urls.site_rules(SITE_RULES) + urls.word_rules())


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of it that stays, the number of copies and the digest they share."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text")
    digests = docs.select("doc_id", F.sha2(copies.without_white_space(text_or_empty()), 256).alias("text_sha256"))
    return (
        copies.exact_copies(docs)
        .join(digests, "doc_id")
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    )


def document_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its lines, those dropped because at least three documents share them, and a digest of the rest."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", text_or_empty().alias("text"))
    dropped = stored(lines.repeated_lines(docs), "dropped-lines")
    n_dropped = F.aggregate("dropped", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"] + 1)
    return docs.join(sized(dropped), "doc_id", "left").select(
        "doc_id",
        F.size(lines.line_array(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0)).alias("n_dropped"),
        F.sha2(F.array_join(lines.kept_lines(F.col("text"), F.col("dropped")), "\n"), 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, word replacements included, with the item."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text")
    return decontamination.benchmark_overlaps(docs, read_table(spark, root, BENCHMARK))


def packed_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents in sequences of 2,048 tokens, each source with its share of every window.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, root, DOCUMENTS), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window"
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its e-mail addresses, IP addresses, card and phone numbers, and further identifiers by context.

    The counts and ``base_sha256`` cover the well-formed ones; ``spans`` lists all.
    """
    found = personal.personal_data(read_table(spark, root, DOCUMENTS))
    order = F.array(*map(F.lit, personal.KINDS))
    listed = lambda spans: F.array_join(
        F.transform(
            F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"]))),
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in personal.KINDS],
        F.sha2(listed(F.col("fixed")), 256).alias("base_sha256"),
        listed(F.concat("fixed", "learned")).alias("spans"),
    )


def document_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group it forms with others whose four-word shingles agree by at least 85 percent."""
    docs = read_table(spark, root, DOCUMENTS)
    return similarity.similar_groups(docs, n_words=4, similarity=0.85)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the bytes it loses because 100-byte strings of it occurred earlier, and a digest of the rest."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text")
    removed = stored(passages.repeated_passages(docs), "removed-passages")
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return passages.remaining_bytes(docs, removed).select(
        "doc_id",
        F.col("n_bytes").cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )


def page_content(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, without menus, adverts, notices, comments and markup."""
    pages = read_table(spark, root, PAGES)
    text = content.extract_content(pages, content.train_content_model(pages))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its word, symbol and repetition counts and whether rules and classifier keep it."""
    docs = read_table(spark, root, DOCUMENTS)
    return quality.judge_quality(docs, quality.train_quality(docs, read_table(spark, root, LABELS)))


def document_tokenizer_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document with how a byte-level and a SentencePiece tokenizer agree on it.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; it defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align_tokenizers(read_table(spark, root, DOCUMENTS), *paths)
