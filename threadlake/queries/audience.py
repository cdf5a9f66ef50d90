"""Named queries over audiences, trends and threads, and Silver as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlake.operators import audience, threads
from threadlake.queries.activity import HASHTAG_COUNTS_DAILY_SQL, POSTS_CURRENT_SQL
from threadlake.queries.common import CREATED_DATE_SQL, VALID_CREATED_AT_SQL
from threadlake.sinks.lake import read_partitions, write_partitions
from threadlake.sources.tables import POSTS, SEARCH_QUERIES, read_table, scratch_dir


def audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many users replied to each two of the tracked accounts."""
    return audience.audience_overlap(read_table(spark, root, POSTS), read_table(spark, root, SEARCH_QUERIES))


def author_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts of authors and how many of them post again in later weeks."""
    return audience.author_retention(read_table(spark, root, POSTS))


def trending_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The ten hashtags per day that rose most against their own week before."""
    return audience.trending_hashtags(read_table(spark, root, POSTS))


def reply_trees(spark: SparkSession, root: str) -> DataFrame:
    """The reply tree of every conversation."""
    return threads.reply_trees(read_table(spark, root, POSTS))


def silver_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Silver posts written as JSON Lines, one folder per batch, and read back."""
    posts = read_table(spark, root, POSTS)
    out = scratch_dir(spark, "silver-json")
    write_partitions(posts, out, fmt="json")
    return read_partitions(spark, out, posts.schema, fmt="json").select(*posts.columns)


AUDIENCE_OVERLAP_SQL = """
WITH acc AS (SELECT DISTINCT account_id FROM search_queries WHERE account_id IS NOT NULL),
aud AS (SELECT DISTINCT in_reply_to_user_id AS account_id, author_id FROM posts
        WHERE author_id <> in_reply_to_user_id AND in_reply_to_user_id IN (SELECT account_id FROM acc)),
n AS (SELECT a.account_id, count(author_id) AS n FROM acc a LEFT JOIN aud USING (account_id) GROUP BY 1),
both_ AS (SELECT x.account_id AS a, y.account_id AS b, count(*) AS n FROM aud x JOIN aud y USING (author_id) GROUP BY 1, 2)
SELECT x.account_id AS account_a, y.account_id AS account_b, x.n AS n_a, y.n AS n_b, coalesce(c.n, 0) AS n_both,
       coalesce(c.n, 0) / nullif(x.n + y.n - coalesce(c.n, 0), 0) AS overlap
FROM n x JOIN n y ON x.account_id < y.account_id LEFT JOIN both_ c ON c.a = x.account_id AND c.b = y.account_id
"""

AUTHOR_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT author_id, CAST(date_trunc('week', {CREATED_DATE_SQL}) AS DATE) AS week FROM posts
           WHERE author_id IS NOT NULL AND {CREATED_DATE_SQL} IS NOT NULL),
firsts AS (SELECT author_id, min(week) AS cohort_week FROM w GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS n_cohort FROM firsts GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_no, n_cohort, count(*) AS n_active,
       count(*) / n_cohort AS retention
FROM w JOIN firsts USING (author_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2, 3
"""

TRENDING_HASHTAGS_SQL = f"""
WITH c AS ({HASHTAG_COUNTS_DAILY_SQL}),
b AS (SELECT x.created_date, x.tag, x.n_posts, CAST(coalesce(sum(y.n_posts), 0) AS BIGINT) AS n_before
      FROM c x LEFT JOIN c y ON y.tag = x.tag AND y.created_date BETWEEN x.created_date - 7 AND x.created_date - 1
      GROUP BY 1, 2, 3),
l AS (SELECT *, 7 * (n_posts + 1) / (n_before + 7) AS lift FROM b)
SELECT created_date,
       CAST(row_number() OVER (PARTITION BY created_date ORDER BY lift DESC, n_posts DESC, tag) AS INTEGER) AS place,
       tag, n_posts, n_before, lift
FROM l QUALIFY place <= 10
"""

REPLY_TREES_SQL = f"""
WITH RECURSIVE c AS (SELECT * FROM ({POSTS_CURRENT_SQL}) WHERE conversation_id IS NOT NULL AND {VALID_CREATED_AT_SQL}),
p AS (SELECT a.id, a.conversation_id, b.id AS parent_id
      FROM c a LEFT JOIN c b ON b.conversation_id = a.conversation_id AND b.author_id = a.in_reply_to_user_id
           AND (b.created_at < a.created_at OR (b.created_at = a.created_at AND b.id < a.id))
      QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.created_at DESC NULLS LAST, b.id DESC) = 1),
t AS (SELECT id, conversation_id, parent_id, 0 AS depth, id AS top_id FROM p WHERE parent_id IS NULL
      UNION ALL
      SELECT p.id, p.conversation_id, p.parent_id, t.depth + 1, t.top_id FROM p JOIN t ON p.parent_id = t.id),
n AS (SELECT parent_id, count(*) AS n_answers FROM p WHERE parent_id IS NOT NULL GROUP BY 1)
SELECT t.id, t.conversation_id, t.parent_id, t.depth, t.top_id, coalesce(n.n_answers, 0) AS n_answers
FROM t LEFT JOIN n ON n.parent_id = t.id
"""

SILVER_TO_JSON_SQL = "SELECT * FROM posts"
