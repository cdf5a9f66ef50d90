"""User profiles from Silver user rows: latest profile, handle history, and the author
profile known at each post's batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from threadlake.functions.dates import created_date
from threadlake.operators.joins import lookup_join


def user_profiles_latest(users: DataFrame) -> DataFrame:
    """Current profile per user id.

    ``max(struct(process_date, username, name))`` picks the latest batch, then the
    greatest username in it, then the greatest non-null name with that username (a null
    name sorts below every string). One aggregation, combined map-side.
    """
    return (
        users.groupBy("id")
        .agg(
            F.min("process_date").alias("first_process_date"),
            F.max(F.struct("process_date", "username", "name")).alias("_latest"),
        )
        .select(
            "id",
            "first_process_date",
            F.col("_latest.process_date").alias("last_process_date"),
            F.col("_latest.username").alias("username"),
            F.col("_latest.name").alias("name"),
        )
    )


def username_history(users: DataFrame) -> DataFrame:
    """When each (user, handle) was first and last seen, and in how many rows."""
    return users.groupBy("id", "username").agg(
        F.min("process_date").alias("first_seen"),
        F.max("process_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def posts_with_authors(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Each post row with the author's username as known at the post's batch.

    An as-of join without pairs: an author's batches, those with a post and those with a profile, stand in
    one row each, and every row takes over the last profile seen so far. The result is
    then attached to the posts with a keyed lookup.
    """
    profile = F.struct(F.col("process_date").alias("profile_date"), "username")
    profiles = users.select(F.col("id").alias("author_id"), "process_date", profile.alias("profile"), F.lit(False).alias("posted"))
    keys = posts.select("author_id", "process_date", F.lit(None).cast(profiles.schema["profile"].dataType).alias("profile"), F.lit(True).alias("posted"))
    so_far = W.partitionBy("author_id").orderBy("process_date").rowsBetween(W.unboundedPreceding, 0)
    as_of = (
        keys.unionByName(profiles)
        .where(F.col("author_id").isNotNull())
        .groupBy("author_id", "process_date")
        .agg(F.max("profile").alias("profile"), F.bool_or("posted").alias("posted"))
        .withColumn("profile", F.last("profile", ignorenulls=True).over(so_far))
        .where("posted")
        .select("author_id", "process_date", "profile.profile_date", "profile.username")
    )
    return lookup_join(
        posts.select("id", "process_date", "author_id"),
        as_of,
        ["author_id", "process_date"],
        "left",
    ).select("id", "process_date", "author_id", "profile_date", "username")


def user_activity(posts: DataFrame, users: DataFrame) -> DataFrame:
    """One row per user seen as author, reply target or user row: latest username, distinct
    posts written, replies sent and received, and first / last creation date of their posts.

    The per-user summaries are unioned and combined by one aggregation, so a popular user
    is one row per summary rather than a hot key in a join.
    """
    dated = posts.withColumn("created_date", created_date("created_at"))
    authored = dated.where(F.col("author_id").isNotNull()).groupBy(F.col("author_id").alias("user_id")).agg(
        F.count_distinct("id").alias("n_posts"),
        F.count_distinct(F.when(F.col("in_reply_to_user_id").isNotNull(), F.col("id"))).alias("n_replies_sent"),
        F.min("created_date").alias("first_post_date"),
        F.max("created_date").alias("last_post_date"),
    )
    received = (
        posts.where(F.col("in_reply_to_user_id").isNotNull())
        .groupBy(F.col("in_reply_to_user_id").alias("user_id"))
        .agg(F.count_distinct("id").alias("n_replies_received"))
    )
    names = user_profiles_latest(users).select(F.col("id").alias("user_id"), "username")
    parts = [authored, received, names]
    cols = {
        "username": "string",
        "n_posts": "bigint",
        "n_replies_sent": "bigint",
        "n_replies_received": "bigint",
        "first_post_date": "date",
        "last_post_date": "date",
    }
    aligned = [
        p.select("user_id", *[(F.col(c) if c in p.columns else F.lit(None)).cast(t).alias(c) for c, t in cols.items()])
        for p in parts
    ]
    combined = aligned[0].unionByName(aligned[1]).unionByName(aligned[2])
    return combined.groupBy("user_id").agg(
        F.max("username").alias("username"),
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("n_posts", "n_replies_sent", "n_replies_received")],
        F.max("first_post_date").alias("first_post_date"),
        F.max("last_post_date").alias("last_post_date"),
    )
