"""Approximate daily summaries: distinct counts, like quantiles and heavy-hitter threads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.functions.dates import created_date

# HyperLogLog++ relative standard deviation for the distinct estimates.
DISTINCT_RSD = 0.01

# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct(posts: DataFrame) -> DataFrame:
    """HyperLogLog estimates of daily distinct posts and conversations."""
    return (
        posts.withColumn("created_date", created_date("created_at"))
        .groupBy("created_date")
        .agg(
            F.approx_count_distinct("id", DISTINCT_RSD).alias("approx_posts"),
            F.approx_count_distinct("conversation_id", DISTINCT_RSD).alias("approx_conversations"),
        )
    )


def approx_like_quantiles(posts: DataFrame) -> DataFrame:
    """Approximate median, p90 and p99 of per-post likes for each creation date."""
    per_post = (
        posts.withColumn("created_date", created_date("created_at"))
        .where(F.col("created_date").isNotNull() & F.col("id").isNotNull())
        .groupBy("created_date", "id")
        .agg(F.max("like_count").alias("likes"))
        .where(F.col("likes").isNotNull())
    )
    q = F.percentile_approx("likes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        per_post.groupBy("created_date")
        .agg(F.count(F.lit(1)).alias("n_posts"), q.alias("_q"))
        .select(
            "created_date",
            "n_posts",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def top_conversation_shares(posts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Conversations holding at least ``min_share`` of a day's distinct posts.

    The counts per (day, conversation) are exact: they come from one keyed aggregation,
    which is as cheap as a sketch here and has no error to bound.
    """
    rows = posts.withColumn("created_date", created_date("created_at")).where(
        F.col("created_date").isNotNull() & F.col("id").isNotNull()
    )
    per_conv = (
        rows.where(F.col("conversation_id").isNotNull())
        .groupBy("created_date", "conversation_id")
        .agg(F.count_distinct("id").alias("n_posts_est"))
    )
    per_day = rows.groupBy("created_date").agg(F.count_distinct("id").alias("_day_posts"))
    return (
        per_conv.join(per_day, "created_date")
        .where(F.col("n_posts_est") >= F.col("_day_posts") * F.lit(min_share))
        .select("created_date", "conversation_id", "n_posts_est")
    )
