"""Reply trees of conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from threadlake.functions.dates import valid_created_at
from threadlake.operators.quality import posts_current
from threadlake.sources.tables import ensure_checkpoint_dir


def _answered_posts(current: DataFrame) -> DataFrame:
    """(id, conversation_id, parent_id): the last earlier post, in its conversation, of the user each post answers.

    One account may draw most replies of a huge thread, so the search runs hour by hour: each hour
    is a group of its own, which starts with the account's last post from the hours before.
    """
    # Each post stands once with the user it answers and once, just after that, with its author.
    roles = F.array(
        F.struct(F.col("in_reply_to_user_id").alias("user"), F.lit(False).alias("wrote")),
        F.struct(F.col("author_id").alias("user"), F.lit(True).alias("wrote")),
    )
    events = (
        current.select("conversation_id", F.substring("created_at", 1, 13).alias("hour"), "created_at", "id", F.inline(roles))
        .where(F.col("user").isNotNull() | ~F.col("wrote"))
        .checkpoint()
    )
    thread = ["conversation_id", "user"]
    # At most one row per thread, user and hour comes together here.
    before = W.partitionBy(*thread).orderBy("hour").rowsBetween(W.unboundedPreceding, -1)
    latest = F.max(F.when(F.col("wrote"), F.struct("created_at", "id")))
    carried = (
        events.where(F.col("user").isNotNull())
        .groupBy(*thread, "hour")
        .agg(latest.alias("latest"), F.bool_or(~F.col("wrote")).alias("asked"))
        .withColumn("latest", F.last("latest", ignorenulls=True).over(before))
        .where(F.col("asked") & F.col("latest").isNotNull())
        .select("conversation_id", "hour", "latest.created_at", "latest.id", "user", F.lit(True).alias("wrote"))
    )
    until_now = W.partitionBy(*thread, "hour").orderBy("created_at", "id", "wrote").rowsBetween(W.unboundedPreceding, 0)
    replies = (
        events.where(F.col("user").isNotNull())
        .unionByName(carried)
        .withColumn("parent_id", F.last(F.when(F.col("wrote"), F.col("id")), ignorenulls=True).over(until_now))
        .where(~F.col("wrote"))
    )
    starters = events.where(F.col("user").isNull()).withColumn("parent_id", F.lit(None).cast("string"))
    return replies.unionByName(starters).select("id", "conversation_id", "parent_id")


def reply_trees(posts: DataFrame) -> DataFrame:
    """The post that each post most likely answers, its depth, the top of its tree and its number of answers.

    A reply names a user, not a post: it is taken to answer that user's latest earlier post
    in the conversation. Posts without a conversation or a valid creation time are left out.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    parents = _answered_posts(
        posts_current(posts).where(F.col("conversation_id").isNotNull() & valid_created_at("created_at"))
    ).checkpoint()
    # Pointer doubling: every round, a post takes over how far its ancestor has come.
    state = parents.select(
        "id",
        F.col("parent_id").alias("up"),
        F.col("parent_id").isNotNull().cast("int").alias("depth"),
        F.coalesce("parent_id", "id").alias("top_id"),
    )
    while not state.where(F.col("up").isNotNull()).isEmpty():
        ancestor = state.select(
            F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("top_id").alias("top")
        )
        climbed = state.where(F.col("up").isNotNull()).drop("top_id").join(ancestor, "up")
        state = (
            climbed.select("id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("top").alias("top_id"))
            .unionByName(state.where(F.col("up").isNull()))
            .checkpoint()
        )
    answers = parents.where(F.col("parent_id").isNotNull()).groupBy(F.col("parent_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n_answers")
    )
    return (
        parents.join(state, "id")
        .join(answers, "id", "left")
        .fillna(0, ["n_answers"])
        .select("id", "conversation_id", "parent_id", "depth", "top_id", "n_answers")
    )
