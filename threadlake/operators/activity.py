"""Post activity summaries over Silver posts: volumes, counters, threads and authors.

All of them are aggregations keyed by day, hour, conversation or author. Distinct counts
are planned by Spark as a partial aggregation on (key, value) followed by a count per key,
so a conversation or author holding a large share of the rows is split across tasks by
value before it is counted.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlake.functions.dates import created_date, created_timestamp, hour_start, valid_created_at, weekday
from threadlake.functions.text import hashtags, mentions
from threadlake.operators.joins import lookup_join
from threadlake.operators.ranking import top_k_per_group
from threadlake.schemas import METRIC_FIELDS


def with_created_date(posts: DataFrame) -> DataFrame:
    return posts.withColumn("created_date", created_date("created_at"))


def daily_metrics(posts: DataFrame) -> DataFrame:
    """Likes, quotes, replies and reposts per creation date, each post once at its highest counters."""
    per_post = (
        with_created_date(posts)
        .where(F.col("id").isNotNull())
        .groupBy("created_date", "id")
        .agg(*[F.max(c).alias(c) for c in METRIC_FIELDS])
    )
    return per_post.groupBy("created_date").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.coalesce(F.sum("like_count"), F.lit(0)).alias("likes"),
        F.coalesce(F.sum("quote_count"), F.lit(0)).alias("quotes"),
        F.coalesce(F.sum("reply_count"), F.lit(0)).alias("replies"),
        F.coalesce(F.sum("retweet_count"), F.lit(0)).alias("retweets"),
    )


def hourly_volume(posts: DataFrame) -> DataFrame:
    """Distinct posts and authors per UTC hour of valid creation times."""
    ts = created_timestamp("created_at")
    return (
        posts.where(ts.isNotNull())
        .groupBy(hour_start(ts).alias("hour_start"))
        .agg(F.count_distinct("id").alias("n_posts"), F.count_distinct("author_id").alias("n_authors"))
    )


def daily_posts(posts: DataFrame) -> DataFrame:
    """Distinct non-null post ids per non-null creation date."""
    return (
        with_created_date(posts)
        .where(F.col("created_date").isNotNull() & F.col("id").isNotNull())
        .groupBy("created_date")
        .agg(F.count_distinct("id").alias("n_posts"))
    )


def weekday_profile(posts: DataFrame) -> DataFrame:
    """Average daily distinct posts per day of the week."""
    return (
        daily_posts(posts)
        .groupBy(weekday("created_date").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("n_days"), F.sum("n_posts").alias("n_posts"))
        .withColumn("avg_posts", F.col("n_posts") / F.col("n_days"))
    )


def posts_week_over_week(posts: DataFrame) -> DataFrame:
    """Daily distinct posts next to the count of the same weekday a week earlier."""
    daily = daily_posts(posts)
    earlier = daily.select(
        F.date_add("created_date", 7).alias("created_date"), F.col("n_posts").alias("prev_week")
    )
    # One row per calendar day on both sides: a small keyed join.
    return daily.join(earlier, "created_date", "left").select(
        "created_date", "n_posts", "prev_week", (F.col("n_posts") - F.col("prev_week")).alias("change")
    )


def new_authors_daily(posts: DataFrame) -> DataFrame:
    """Authors per creation date, split into first-time and returning ones."""
    author_days = (
        with_created_date(posts)
        .where(F.col("author_id").isNotNull() & F.col("created_date").isNotNull())
        .select("author_id", "created_date")
        .distinct()
    )
    # After the distinct an author has at most one row per calendar day.
    first = author_days.withColumn(
        "first_date", F.min("created_date").over(Window.partitionBy("author_id"))
    )
    return (
        first.groupBy("created_date")
        .agg(
            F.count(F.lit(1)).alias("n_authors"),
            F.sum((F.col("first_date") == F.col("created_date")).cast("long")).alias("n_new"),
        )
        .withColumn("n_returning", F.col("n_authors") - F.col("n_new"))
    )


def batch_lateness(posts: DataFrame) -> DataFrame:
    """Rows and distinct posts per batch by days between creation and arrival."""
    return (
        with_created_date(posts)
        .withColumn("lag_days", F.date_diff("process_date", "created_date").cast("int"))
        .groupBy("process_date", "lag_days")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_posts"))
    )


def top_per_day(posts: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` values of ``key`` with the most distinct posts per creation date."""
    counts = (
        with_created_date(posts)
        .where(F.col("created_date").isNotNull() & F.col(key).isNotNull())
        .groupBy("created_date", key)
        .agg(F.count_distinct("id").alias("n_posts"))
    )
    ranked = top_k_per_group(
        counts, ["created_date"], [F.col("n_posts").desc(), F.col(key).asc()], k, spread_by=[key]
    )
    return ranked.select("created_date", F.col("rank").cast("int"), key, "n_posts")


def top_repliers(posts: DataFrame, account_id: str, k: int = 20) -> DataFrame:
    """The ``k`` users with the most distinct replies to the account."""
    counts = (
        posts.where(
            (F.col("in_reply_to_user_id") == F.lit(account_id))
            & F.col("author_id").isNotNull()
            & (F.col("author_id") != F.lit(account_id))
        )
        .groupBy("author_id")
        .agg(F.count_distinct("id").alias("n_replies"))
        .where(F.col("n_replies") > 0)
    )
    # A global top-k: Spark keeps k rows per partition and merges them (TakeOrderedAndProject).
    top = counts.orderBy(F.col("n_replies").desc(), F.col("author_id").asc()).limit(k)
    ranked = top_k_per_group(
        top.withColumn("_all", F.lit(0)),
        ["_all"],
        [F.col("n_replies").desc(), F.col("author_id").asc()],
        k,
        spread_by=["author_id"],
    )
    return ranked.select(F.col("rank").cast("int"), "author_id", "n_replies")


def reply_targets_daily(posts: DataFrame) -> DataFrame:
    """Replies received and distinct repliers per user and creation date."""
    return (
        with_created_date(posts)
        .where(F.col("in_reply_to_user_id").isNotNull())
        .groupBy("created_date", "in_reply_to_user_id")
        .agg(F.count_distinct("id").alias("n_replies"), F.count_distinct("author_id").alias("n_repliers"))
    )


def hashtag_counts_daily(posts: DataFrame) -> DataFrame:
    """Distinct posts per (creation date, lower-cased hashtag)."""
    return (
        with_created_date(posts)
        .where(F.col("created_date").isNotNull() & F.col("text").contains("#"))
        .select("created_date", "id", F.explode(hashtags("text")).alias("tag"))
        .groupBy("created_date", "tag")
        .agg(F.count_distinct("id").alias("n_posts"))
    )


def account_mentions_daily(posts: DataFrame, handles: DataFrame) -> DataFrame:
    """Posts and authors per (handle label, creation date) mentioning the handle.

    ``handles`` has one column ``label``; it is a small configuration table and is
    broadcast after a size check.
    """
    keyed = handles.where(F.col("label").isNotNull()).select(
        "label", F.lower("label").alias("mention")
    ).distinct()
    found = (
        with_created_date(posts)
        .where(F.col("created_date").isNotNull() & F.col("text").contains("@"))
        .select("created_date", "id", "author_id", F.explode(mentions("text")).alias("mention"))
    )
    return (
        lookup_join(found, keyed, ["mention"], "inner")
        .groupBy("label", "created_date")
        .agg(F.count_distinct("id").alias("n_posts"), F.count_distinct("author_id").alias("n_authors"))
    )


def thread_growth(posts: DataFrame) -> DataFrame:
    """Posts each conversation gained per batch and its running size."""
    first_seen = (
        posts.where(F.col("conversation_id").isNotNull() & F.col("id").isNotNull())
        .groupBy("conversation_id", "id")
        .agg(F.min("process_date").alias("process_date"))
    )
    new = first_seen.groupBy("conversation_id", "process_date").agg(F.count(F.lit(1)).alias("new_posts"))
    # At most one row per conversation and batch date reaches the running sum.
    running = Window.partitionBy("conversation_id").orderBy("process_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return new.withColumn("total_posts", F.sum("new_posts").over(running))


def conversation_summary(posts: DataFrame, account_id: str) -> DataFrame:
    """Size, participants, time span, root presence and the account's part per conversation."""
    valid_at = F.when(created_timestamp("created_at").isNotNull(), F.col("created_at"))
    return (
        posts.where(F.col("conversation_id").isNotNull())
        .groupBy("conversation_id")
        .agg(
            F.count_distinct("id").alias("n_posts"),
            F.count_distinct("author_id").alias("n_authors"),
            F.min(valid_at).alias("first_created_at"),
            F.max(valid_at).alias("last_created_at"),
            F.coalesce(F.max(F.col("id") == F.col("conversation_id")), F.lit(False)).alias("has_root"),
            F.count_distinct(F.when(F.col("author_id") == F.lit(account_id), F.col("id"))).alias("focal_posts"),
        )
    )


def focal_thread_activity(posts: DataFrame, account_id: str) -> DataFrame:
    """Per batch, activity of other users in each thread the account posted in."""
    threads = (
        posts.where((F.col("author_id") == F.lit(account_id)) & F.col("conversation_id").isNotNull())
        .groupBy("process_date", "conversation_id")
        .agg(F.count(F.lit(1)).alias("focal_rows"))
    )
    other = F.col("author_id").isNotNull() & (F.col("author_id") != F.lit(account_id))
    rows = posts.where(F.col("conversation_id").isNotNull()).select(
        "process_date", "conversation_id", "id", "author_id", "in_reply_to_user_id"
    )
    in_threads = lookup_join(rows, threads.drop("focal_rows"), ["process_date", "conversation_id"], "inner")
    activity = in_threads.where(other).groupBy("process_date", "conversation_id").agg(
        F.count_distinct("id").alias("other_posts"),
        F.count_distinct("author_id").alias("other_authors"),
        F.count_distinct(
            F.when(F.col("in_reply_to_user_id") == F.lit(account_id), F.col("id"))
        ).alias("replies_to_focal"),
    )
    return threads.join(activity, ["process_date", "conversation_id"], "left").select(
        "process_date",
        "conversation_id",
        "focal_rows",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("other_posts", "other_authors", "replies_to_focal")],
    )


def focal_response_latency(posts: DataFrame, account_id: str) -> DataFrame:
    """For threads the account started, time until another user first posted in them."""
    ts = created_timestamp("created_at")
    valid = posts.where(ts.isNotNull())
    roots = (
        valid.where((F.col("author_id") == F.lit(account_id)) & (F.col("id") == F.col("conversation_id")))
        .groupBy("conversation_id")
        .agg(F.min("created_at").alias("root_created_at"))
    )
    others = valid.where(
        F.col("author_id").isNotNull() & (F.col("author_id") != F.lit(account_id))
    ).select("conversation_id", "created_at")
    responses = (
        lookup_join(others, roots, ["conversation_id"], "inner")
        .where(F.col("created_at") >= F.col("root_created_at"))
        .groupBy("conversation_id")
        .agg(F.min("created_at").alias("first_response_at"))
    )
    return roots.join(responses, "conversation_id", "left").select(
        "conversation_id",
        "root_created_at",
        "first_response_at",
        F.floor(
            (F.unix_millis(created_timestamp("first_response_at")) - F.unix_millis(created_timestamp("root_created_at")))
            / 1000
        ).alias("response_seconds"),
    )



# Posts of an account whose engagement tells what it usually draws.
USUAL_POSTS = 20


def standout_posts(posts: DataFrame, accounts: DataFrame, before: int = USUAL_POSTS) -> DataFrame:
    """Engagement of each account's post against the median of the ``before`` posts that the account wrote before it.

    ``accounts`` has account_id. A post counts once, with the highest value of each counter over its rows. Only the accounts'
    own posts are sorted, one account per task: as many as one author writes.
    """
    counters = [F.coalesce(F.max(name), F.lit(0).cast("long")) for name in METRIC_FIELDS]
    own = lookup_join(
        posts.where(valid_created_at()).withColumnRenamed("author_id", "account_id"),
        accounts.where(F.col("account_id").isNotNull()).select("account_id").distinct(),
        ["account_id"],
        "left_semi",
    )
    drawn = own.groupBy("account_id", "id").agg(F.min("created_at").alias("created_at"), reduce(add, counters).alias("engagement"))
    earlier = Window.partitionBy("account_id").orderBy("created_at", "id").rowsBetween(-before, -1)
    return drawn.withColumn("usual", F.percentile("engagement", F.lit(0.5)).over(earlier)).withColumn(
        "times_usual", (F.col("engagement") + 1) / (F.col("usual") + 1)
    )
