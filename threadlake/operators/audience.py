"""Who answers, who comes back and what is on the rise: audiences, cohorts and hashtag trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from threadlake.functions.dates import created_date
from threadlake.operators.activity import hashtag_counts_daily
from threadlake.operators.joins import lookup_join
from threadlake.operators.ranking import top_k_per_group


def audience_overlap(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each pair of ``accounts`` (account_id), how many users replied to one, the other and both.

    ``overlap`` is the share of users in both among those in either. Pairs without common
    users are listed too, so the result has a row for every two accounts.
    """
    accounts = accounts.where(F.col("account_id").isNotNull()).select("account_id").distinct()
    replies = posts.where(F.col("author_id") != F.col("in_reply_to_user_id")).select(
        F.col("in_reply_to_user_id").alias("account_id"), "author_id"
    )
    audience = lookup_join(replies, accounts, ["account_id"], "inner").distinct()
    sizes = accounts.join(audience.groupBy("account_id").agg(F.count("author_id").alias("n")), "account_id", "left")
    side = lambda df, name: df.withColumnRenamed("account_id", f"account_{name}").withColumnRenamed("n", f"n_{name}")
    ordered = F.col("account_a") < F.col("account_b")
    # A user has at most one row per account here, so the pairs of a user stay few.
    common = (
        side(audience, "a")
        .join(side(audience, "b"), "author_id")
        .where(ordered)
        .groupBy("account_a", "account_b")
        .agg(F.count(F.lit(1)).alias("n_both"))
    )
    counted = (
        side(sizes, "a")
        .join(side(sizes, "b"), ordered)
        .join(common, ["account_a", "account_b"], "left")
        .fillna(0, ["n_a", "n_b", "n_both"])
    )
    either = F.col("n_a") + F.col("n_b") - F.col("n_both")
    return counted.select(
        "account_a", "account_b", "n_a", "n_b", "n_both", F.try_divide("n_both", either).alias("overlap")
    )


def author_retention(posts: DataFrame) -> DataFrame:
    """Of the authors who first posted in a week, how many posted again in each later week."""
    weeks = (
        posts.select("author_id", F.trunc(created_date("created_at"), "week").alias("week"))
        .dropna()
        .distinct()
        .withColumn("cohort_week", F.min("week").over(W.partitionBy("author_id")))
    )
    active = weeks.groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_no")).agg(
        F.count(F.lit(1)).alias("n_active")
    )
    # Everyone is active in week 0, the largest of the cohort.
    cohort = F.max("n_active").over(W.partitionBy("cohort_week"))
    return active.select(
        "cohort_week", "week_no", cohort.alias("n_cohort"), "n_active", (F.col("n_active") / cohort).alias("retention")
    )


def trending_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hashtags of each day that rose most against their own seven days before.

    The lift compares a day's posts with the daily average before it; one post more on each
    day keeps tags that are new from having an endless lift.
    """
    week_before = W.partitionBy("tag").orderBy(F.unix_date("created_date")).rangeBetween(-7, -1)
    counts = hashtag_counts_daily(posts).withColumn(
        "n_before", F.coalesce(F.sum("n_posts").over(week_before), F.lit(0).cast("long"))
    )
    lifted = counts.withColumn("lift", 7 * (F.col("n_posts") + 1) / (F.col("n_before") + 7))
    order = [F.col("lift").desc(), F.col("n_posts").desc(), F.col("tag")]
    return top_k_per_group(lifted, ["created_date"], order, k, ["tag"], "place").select(
        "created_date", "place", "tag", "n_posts", "n_before", "lift"
    )
