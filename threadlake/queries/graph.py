"""Named queries over the reply graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlake.operators import graph
from threadlake.queries.common import ACCOUNT_ID
from threadlake.sources.tables import POSTS, read_table


def reply_graph(spark: SparkSession, root: str) -> DataFrame:
    """Weighted user-to-user reply edges over all batches."""
    return graph.reply_graph(read_table(spark, root, POSTS))


def reply_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every user in the reply graph."""
    return graph.reply_pagerank(read_table(spark, root, POSTS))


def reply_components(spark: SparkSession, root: str) -> DataFrame:
    """Communities of users connected by replies."""
    return graph.reply_components(read_table(spark, root, POSTS))


def focal_reach(spark: SparkSession, root: str) -> DataFrame:
    """Users within three reply hops of the tracked account."""
    return graph.reply_reach(read_table(spark, root, POSTS), ACCOUNT_ID)


REPLY_GRAPH_SQL = """
SELECT author_id AS src_user, in_reply_to_user_id AS dst_user, CAST(count(DISTINCT id) AS BIGINT) AS n_replies
FROM posts WHERE author_id IS NOT NULL AND in_reply_to_user_id IS NOT NULL GROUP BY 1, 2
"""

FOCAL_REACH_SQL = f"""
WITH e AS (SELECT DISTINCT author_id AS u, in_reply_to_user_id AS v FROM posts
           WHERE author_id IS NOT NULL AND in_reply_to_user_id IS NOT NULL AND author_id <> in_reply_to_user_id),
h1 AS (SELECT DISTINCT u AS user_id FROM e WHERE v = '{ACCOUNT_ID}'),
h2 AS (SELECT DISTINCT e.u AS user_id FROM e JOIN h1 ON e.v = h1.user_id
       WHERE e.u <> '{ACCOUNT_ID}' AND e.u NOT IN (SELECT user_id FROM h1)),
h3 AS (SELECT DISTINCT e.u AS user_id FROM e JOIN h2 ON e.v = h2.user_id
       WHERE e.u <> '{ACCOUNT_ID}' AND e.u NOT IN (SELECT user_id FROM h1)
         AND e.u NOT IN (SELECT user_id FROM h2))
SELECT user_id, 1 AS hop FROM h1 UNION ALL SELECT user_id, 2 FROM h2 UNION ALL SELECT user_id, 3 FROM h3
"""
