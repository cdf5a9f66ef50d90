"""Access to the lake's tables and to the session's shared scratch space."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of the lake, each stored as ``<root>/<name>.parquet``.
POSTS = "posts"
POST_USERS = "post_users"
BRONZE_LINES = "bronze_lines"
SEARCH_QUERIES = "search_queries"
SEARCH_RESPONSES = "search_responses"
RESPONSE_BODIES = "response_bodies"
ENGAGEMENT_HISTORY = "engagement_history"


def as_column(value: Column | str) -> Column:
    """A column given by name or as an expression."""
    return F.col(value) if isinstance(value, str) else value


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the lake. Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(root, name))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: ``spark.checkpoint.dir``, or the folder set on
    the SparkContext when that setting is absent."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to shared storage before running jobs that keep intermediate tables"
        )
    return base


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    Jobs that materialise intermediate tables (iterative graph rounds, landed files,
    streaming state) write them here, so the data survives the loss of an executor and
    is visible to every node.
    """
    base = shared_folder(spark)
    ensure_checkpoint_dir(spark)
    return os.path.join(base, "threadlake", f"{purpose}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the session's shared checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
