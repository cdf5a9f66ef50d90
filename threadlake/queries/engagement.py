"""Named queries of the engagement report family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.operators import engagement as eng
from threadlake.queries.common import ACCOUNT_ID, CREATED_DATE_SQL
from threadlake.sources.tables import POSTS, SEARCH_QUERIES, ensure_checkpoint_dir, read_table

MEASURES = list(eng.MEASURES)


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, POSTS)


def daily_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Gold report about the tracked account for every Silver batch (pair counting)."""
    return eng.daily_engagement(_posts(spark, root), ACCOUNT_ID)


def daily_engagement_posts(spark: SparkSession, root: str) -> DataFrame:
    """The same report counting distinct posts for the two account measures."""
    return eng.daily_engagement(_posts(spark, root), ACCOUNT_ID, counting="posts")


def focal_conversations(spark: SparkSession, root: str) -> DataFrame:
    """The account's rows reduced to (batch, author, conversation): the report's join side."""
    return eng.focal_conversations(_posts(spark, root), ACCOUNT_ID)


def engagement_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each post row paired with the account's rows in its conversation and batch."""
    return eng.engagement_pairs(_posts(spark, root), ACCOUNT_ID)


def tracked_accounts(spark: SparkSession, root: str) -> list[tuple[str | None, str]]:
    """Distinct (label, account_id) pairs of the tracked searches.

    The searches table is configuration; its size is checked before it is brought to
    the Spark driver as the list of accounts to report on.
    """
    accounts = (
        read_table(spark, root, SEARCH_QUERIES)
        .where(F.col("account_id").isNotNull())
        .select("label", "account_id")
        .distinct()
    )
    rows = accounts.limit(eng.MAX_ACCOUNTS + 1).collect()
    if len(rows) > eng.MAX_ACCOUNTS:
        raise ValueError(f"more than {eng.MAX_ACCOUNTS} tracked accounts")
    return [(r["label"], r["account_id"]) for r in rows]


def engagement_all_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The report for every tracked account at once, per batch and creation date."""
    report = eng.engagement_report(_posts(spark, root), tracked_accounts(spark, root))
    return report.select(
        "label", "account_id", "process_date", "created_date", *MEASURES, "weekday"
    )


def engagement_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """The report over all batches, each post once in its latest version."""
    # Only the report's columns travel through the dedup shuffle, not the post text. The
    # deduplicated table feeds several branches of the report, so it is written once to
    # the shared checkpoint folder instead of being recomputed by each branch.
    keys = _posts(spark, root).select(
        "id", "process_date", "created_at", "author_id", "conversation_id", "in_reply_to_user_id"
    )
    ensure_checkpoint_dir(spark)
    latest = eng.latest_versions(keys).checkpoint()
    return eng.daily_engagement(latest, ACCOUNT_ID, batch_cols=())


def engagement_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The report per day, ISO week and overall, all rows forming one batch."""
    return eng.engagement_rollup(_posts(spark, root), ACCOUNT_ID)


def report_pairs_sql(account: str, batch: bool, src: str) -> str:
    """SQL of the report's pair join over view ``src``: each post row with the conversation
    of every matching account row (``matched``), or once with null when it has none."""
    by = "p.process_date = f.process_date AND " if batch else ""
    return f"""
    WITH p AS (SELECT *, {CREATED_DATE_SQL} AS created_date FROM {src}),
    f AS (SELECT process_date, conversation_id FROM {src} WHERE author_id = '{account}')
    SELECT p.*, f.conversation_id AS matched
    FROM p LEFT JOIN f ON {by}f.conversation_id = p.conversation_id AND p.author_id <> '{account}'
    """


DAILY_ENGAGEMENT_SQL = f"""
WITH pairs AS ({report_pairs_sql(ACCOUNT_ID, True, "posts")})
SELECT process_date, created_date,
       CAST(count(DISTINCT id) AS BIGINT) AS n_tweets,
       CAST(count(DISTINCT conversation_id) AS BIGINT) AS n_conversation,
       CAST(count(matched) AS BIGINT) AS focal_conversation,
       CAST(count(CASE WHEN in_reply_to_user_id = '{ACCOUNT_ID}' THEN 1 END) AS BIGINT) AS reply_focal,
       strftime(created_date, '%a') AS weekday
FROM pairs GROUP BY process_date, created_date
"""

DAILY_ENGAGEMENT_POSTS_SQL = f"""
WITH p AS (SELECT *, {CREATED_DATE_SQL} AS created_date FROM posts),
threads AS (SELECT DISTINCT process_date, conversation_id FROM posts
            WHERE author_id = '{ACCOUNT_ID}' AND conversation_id IS NOT NULL)
SELECT process_date, created_date,
       CAST(count(DISTINCT id) AS BIGINT) AS n_tweets,
       CAST(count(DISTINCT conversation_id) AS BIGINT) AS n_conversation,
       CAST(count(DISTINCT CASE WHEN author_id <> '{ACCOUNT_ID}' AND EXISTS (
            SELECT 1 FROM threads t WHERE t.process_date = p.process_date
              AND t.conversation_id = p.conversation_id) THEN id END) AS BIGINT) AS focal_conversation,
       CAST(count(DISTINCT CASE WHEN in_reply_to_user_id = '{ACCOUNT_ID}' THEN id END) AS BIGINT) AS reply_focal,
       strftime(created_date, '%a') AS weekday
FROM p GROUP BY process_date, created_date
"""

FOCAL_CONVERSATIONS_SQL = f"""
SELECT process_date, author_id, conversation_id FROM posts WHERE author_id = '{ACCOUNT_ID}'
"""

ENGAGEMENT_PAIRS_SQL = f"""
WITH pairs AS ({report_pairs_sql(ACCOUNT_ID, True, "posts")})
SELECT process_date, id, author_id, conversation_id, in_reply_to_user_id, created_date,
       CAST(CASE WHEN matched IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS conversation_flag,
       CAST(CASE WHEN in_reply_to_user_id = '{ACCOUNT_ID}' THEN 1 ELSE 0 END AS INTEGER) AS reply_flag
FROM pairs
"""

ENGAGEMENT_ALL_ACCOUNTS_SQL = f"""
WITH acc AS (SELECT DISTINCT label, account_id FROM search_queries WHERE account_id IS NOT NULL),
p AS (SELECT *, {CREATED_DATE_SQL} AS created_date FROM posts),
days AS (SELECT process_date, created_date,
                count(DISTINCT id) AS n_tweets, count(DISTINCT conversation_id) AS n_conversation
         FROM p GROUP BY ALL),
f AS (SELECT process_date, conversation_id, author_id AS account_id FROM posts
      WHERE author_id IN (SELECT account_id FROM acc)),
pairs AS (
  SELECT a.account_id, p.process_date, p.created_date,
         count(f.conversation_id) AS focal_conversation,
         count(CASE WHEN p.in_reply_to_user_id = a.account_id THEN 1 END) AS reply_focal
  FROM (SELECT DISTINCT account_id FROM acc) a CROSS JOIN p
  LEFT JOIN f ON f.account_id = a.account_id AND f.process_date = p.process_date
             AND f.conversation_id = p.conversation_id AND p.author_id <> a.account_id
  GROUP BY ALL)
SELECT acc.label, acc.account_id, d.process_date, d.created_date,
       CAST(d.n_tweets AS BIGINT) AS n_tweets, CAST(d.n_conversation AS BIGINT) AS n_conversation,
       CAST(pr.focal_conversation AS BIGINT) AS focal_conversation,
       CAST(pr.reply_focal AS BIGINT) AS reply_focal,
       strftime(d.created_date, '%a') AS weekday
FROM acc CROSS JOIN days d
JOIN pairs pr ON pr.account_id = acc.account_id AND pr.process_date = d.process_date
             AND pr.created_date IS NOT DISTINCT FROM d.created_date
"""

ENGAGEMENT_DEDUPLICATED_SQL = f"""
WITH latest AS (
  SELECT * FROM posts WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY process_date DESC,
      created_at ASC NULLS FIRST, author_id ASC NULLS FIRST,
      conversation_id ASC NULLS FIRST, in_reply_to_user_id ASC NULLS FIRST) = 1),
pairs AS ({report_pairs_sql(ACCOUNT_ID, False, "latest")})
SELECT created_date,
       CAST(count(DISTINCT id) AS BIGINT) AS n_tweets,
       CAST(count(DISTINCT conversation_id) AS BIGINT) AS n_conversation,
       CAST(count(matched) AS BIGINT) AS focal_conversation,
       CAST(count(CASE WHEN in_reply_to_user_id = '{ACCOUNT_ID}' THEN 1 END) AS BIGINT) AS reply_focal,
       strftime(created_date, '%a') AS weekday
FROM pairs GROUP BY created_date
"""

ENGAGEMENT_ROLLUP_SQL = f"""
WITH pairs AS ({report_pairs_sql(ACCOUNT_ID, False, "posts")}),
lv AS (
  SELECT 'day' AS level, created_date AS period_start, * FROM pairs WHERE created_date IS NOT NULL
  UNION ALL
  SELECT 'week', CAST(date_trunc('week', created_date) AS DATE), * FROM pairs WHERE created_date IS NOT NULL
  UNION ALL
  SELECT 'all', CAST(NULL AS DATE), * FROM pairs)
SELECT level, period_start,
       CAST(count(DISTINCT id) AS BIGINT) AS n_tweets,
       CAST(count(DISTINCT conversation_id) AS BIGINT) AS n_conversation,
       CAST(count(matched) AS BIGINT) AS focal_conversation,
       CAST(count(CASE WHEN in_reply_to_user_id = '{ACCOUNT_ID}' THEN 1 END) AS BIGINT) AS reply_focal
FROM lv GROUP BY level, period_start
"""
