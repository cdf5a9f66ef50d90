"""Erasure of one user from every layer of the lake.

Each layer is searched for the user first, and only the files and batch partitions that hold a trace
are replaced. The handles to mask come from the stored profiles, and Gold depends on the posts. So
Gold goes before the posts and the profiles go last: a run that breaks off can be
started again and finishes what is left.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from threadlake.operators.engagement import daily_engagement
from threadlake.operators.erasure import lines_without_user, may_name_user, names_user, posts_with_traces, posts_without_user
from threadlake.plans.batch import Lake, batch_dates
from threadlake.sinks.lake import existing_paths, land_runs, landed_runs, run_lines, write_partitions
from threadlake.sources.tables import scratch_dir


def _table(spark: SparkSession, folder: str) -> DataFrame:
    """A stored table with every column that any of its batches has."""
    return spark.read.option("mergeSchema", True).parquet(folder)


def _clean_bronze(spark: SparkSession, lake: Lake, user_id: str, handles: list[str]) -> None:
    # Most runs never name the user: only those that may are taken apart.
    runs = landed_runs(spark, lake.bronze).where(may_name_user(F.col("body"), user_id, handles))
    # The new lines are stored before any landed file that they are read from is replaced.
    cleaned = scratch_dir(spark, "erased")
    lines_without_user(run_lines(runs), user_id, handles).write.parquet(cleaned)
    lines = spark.read.parquet(cleaned)
    if lines.where("erased").isEmpty():
        return
    in_run = F.max("erased").over(W.partitionBy("extract_date", "file_name"))
    changed = lines.withColumn("erased", in_run).where("erased").drop("erased")
    land_runs(changed, lake.bronze, staging_root=scratch_dir(spark, "staging"))


def _replace(before: DataFrame, after: DataFrame, folder: str) -> None:
    """Write ``after`` over the partitions that hold rows of ``before``."""
    dates = batch_dates(before, "process_date")
    if dates:
        write_partitions(after, folder, dates=dates)


def erase_user(spark: SparkSession, lake: Lake, user_id: str, account_id: str) -> None:
    """Remove the user's posts, profile and mentions from Bronze and Silver and from the reports on ``account_id``.

    Layers that the lake does not have are passed over. The ids of the user's posts stay where other
    posts name them as their conversation, and where a page's ``meta`` names its first and last post.
    """
    users = _table(spark, lake.silver_users)
    own = users.where(F.col("id") == user_id)
    handles = [r[0] for r in own.where(F.col("username") != "").select("username").distinct().collect()]
    if existing_paths(spark, lake.bronze):
        _clean_bronze(spark, lake, user_id, handles)
    if existing_paths(spark, lake.quarantine):
        bad = _table(spark, lake.quarantine)
        named = names_user(F.col("body"), user_id, handles)
        _replace(bad.where(named), bad.where(~named), lake.quarantine)
    posts = _table(spark, lake.silver_posts)
    touched = batch_dates(posts_with_traces(posts, user_id, handles), "process_date")
    if touched:
        cleaned = posts_without_user(posts.where(F.col("process_date").isin(touched)), user_id, handles)
        write_partitions(daily_engagement(cleaned, account_id), lake.gold, dates=touched)
        write_partitions(cleaned, lake.silver_posts, dates=touched)
    _replace(own, users.where(~F.col("id").eqNullSafe(user_id)), lake.silver_users)
