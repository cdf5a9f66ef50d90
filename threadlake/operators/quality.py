"""Data-quality checks and versioning of Silver posts: bad dates, copies, versions and
referential checks between the Silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.functions.dates import created_timestamp
from threadlake.operators.engagement import latest_versions
from threadlake.schemas import METRIC_FIELDS


def bad_created_at(posts: DataFrame) -> DataFrame:
    """Quarantine list: rows whose ``created_at`` is missing or not a valid UTC instant."""
    return (
        posts.where(created_timestamp("created_at").isNull())
        .groupBy("id", "process_date", "created_at")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def row_digest(df: DataFrame) -> F.Column:
    """A 256-bit digest of a whole row; nulls are written out, so they compare equal."""
    return F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256)


def duplicate_posts(posts: DataFrame) -> DataFrame:
    """Post ids with several rows: rows, distinct row contents and batches.

    Row contents are compared by digest, so the shuffle carries 32 bytes per row instead
    of the post text.
    """
    return (
        posts.where(F.col("id").isNotNull())
        .select("id", "process_date", row_digest(posts).alias("_digest"))
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("_digest").alias("n_distinct_rows"),
            F.count_distinct("process_date").alias("n_batches"),
        )
        .where(F.col("n_rows") > 1)
    )


def post_versions(posts: DataFrame) -> DataFrame:
    """Each post across its batches: first and last batch, copies and highest counters."""
    return (
        posts.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min("process_date").alias("first_process_date"),
            F.max("process_date").alias("last_process_date"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("process_date").alias("n_batches"),
            *[F.max(c).alias(f"max_{c}") for c in METRIC_FIELDS],
        )
    )


def posts_current(posts: DataFrame) -> DataFrame:
    """The current-posts table: one row per id, its latest fetched version.

    Within the latest batch the row smallest in (created_at, author_id, conversation_id,
    in_reply_to_user_id, text) wins, then the one greatest in the counters; nulls first in
    both orders. The choice depends only on the rows, so merging batches in any grouping
    or twice gives the same table.
    """
    tie_break = [F.col("text")] + [-F.col(c) for c in METRIC_FIELDS]
    return latest_versions(posts, tie_break).select(*posts.columns)


def merge_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of Silver rows into a current-posts table (same columns)."""
    return posts_current(current.unionByName(batch))


def orphan_authors(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Per batch, post authors without a user row in the same batch, with their row counts."""
    authored = (
        posts.where(F.col("author_id").isNotNull())
        .groupBy("process_date", "author_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    known = users.select("process_date", F.col("id").alias("author_id")).distinct()
    return authored.join(known, ["process_date", "author_id"], "left_anti")


def orphan_conversations(posts: DataFrame) -> DataFrame:
    """Conversations whose first post is not in Silver, with their posts and first batch."""
    convs = (
        posts.where(F.col("conversation_id").isNotNull())
        .groupBy("conversation_id")
        .agg(
            F.count_distinct("id").alias("n_posts"),
            F.min("process_date").alias("first_process_date"),
        )
    )
    ids = posts.where(F.col("id").isNotNull()).select(F.col("id").alias("conversation_id")).distinct()
    return convs.join(ids, "conversation_id", "left_anti")
