"""Named queries of the Gold side: report table maintenance, export, landing and the
end-to-end daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.operators import reports
from threadlake.operators.engagement import daily_engagement
from threadlake.plans import erasure
from threadlake.plans.batch import Lake, run_batch
from threadlake.queries.bronze import BRONZE_TO_SILVER_SQL
from threadlake.queries.common import ACCOUNT_ID, ACCOUNT_LABEL
from threadlake.queries.engagement import DAILY_ENGAGEMENT_SQL, report_pairs_sql
from threadlake.sinks.lake import land_runs, read_landed, read_partitions, tsv_lines, write_partitions
from threadlake.sinks.report_table import append_loads, create_report_table, read_report_table
from threadlake.sources.tables import BRONZE_LINES, ENGAGEMENT_HISTORY, POST_USERS, POSTS, read_table, scratch_dir


# The user whose erasure was asked for.
ERASED_USER_ID = "4417093"


def _gold(spark: SparkSession, root: str) -> DataFrame:
    return daily_engagement(read_table(spark, root, POSTS), ACCOUNT_ID)


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ENGAGEMENT_HISTORY)


def report_history_latest(spark: SparkSession, root: str) -> DataFrame:
    """The report table without rerun duplicates: latest load per account, batch and day."""
    return reports.latest_loads(_history(spark, root))


def duplicate_loads(spark: SparkSession, root: str) -> DataFrame:
    """Batches loaded more than once and whether the reloads changed the numbers."""
    return reports.duplicate_loads(_history(spark, root))


def gold_to_database(spark: SparkSession, root: str) -> DataFrame:
    """The report table kept in the lake, after one load with the tracked account's Gold rows was appended to it."""
    table = scratch_dir(spark, "report")
    create_report_table(_history(spark, root), table)
    append_loads(reports.gold_rows(_gold(spark, root), ACCOUNT_LABEL), table)
    return read_report_table(spark, table)


def report_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The report table's content after merging Gold rows, replacing earlier loads of their batches."""
    return reports.merged(_history(spark, root), reports.gold_rows(_gold(spark, root), ACCOUNT_LABEL))


def report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Loaded report rows of the tracked account checked against Gold recomputed from Silver."""
    return reports.reconcile(_gold(spark, root), _history(spark, root), ACCOUNT_LABEL)


def export_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows as tab-separated lines for a bulk load."""
    return tsv_lines(_gold(spark, root))


def bronze_land(spark: SparkSession, root: str) -> DataFrame:
    """Land every search run's pages as one JSON Lines file per run and read them back."""
    lake = scratch_dir(spark, "bronze")
    land_runs(read_table(spark, root, BRONZE_LINES), lake, staging_root=scratch_dir(spark, "staging"))
    return read_landed(spark, lake)


def daily_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """Today's run: the latest run date's Bronze pages to Silver and Gold, in a fresh lake."""
    lines = read_table(spark, root, BRONZE_LINES)
    run_date = lines.agg(F.max("extract_date")).first()[0]
    lake = Lake(scratch_dir(spark, "lake"))
    return run_batch(lines, run_date, lake, ACCOUNT_ID, ACCOUNT_LABEL)


def erase_user(spark: SparkSession, root: str) -> DataFrame:
    """Silver posts of a lake from which one user, who asked for it, was erased in every layer."""
    lake = Lake(scratch_dir(spark, "lake"))
    posts = read_table(spark, root, POSTS)
    land_runs(read_table(spark, root, BRONZE_LINES), lake.bronze, staging_root=scratch_dir(spark, "staging"))
    write_partitions(posts, lake.silver_posts)
    write_partitions(read_table(spark, root, POST_USERS), lake.silver_users)
    write_partitions(daily_engagement(posts, ACCOUNT_ID), lake.gold)
    erasure.erase_user(spark, lake, ERASED_USER_ID, ACCOUNT_ID)
    return read_partitions(spark, lake.silver_posts, posts.schema).select(*posts.columns)


_HISTORY_COLS = (
    "label, process_date, created_date, n_tweets, n_conversation, focal_conversation, reply_focal, weekday, loaded_at"
)

REPORT_HISTORY_LATEST_SQL = f"""
SELECT DISTINCT {_HISTORY_COLS} FROM engagement_history
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY label, process_date, created_date)
"""

DUPLICATE_LOADS_SQL = """
WITH loads AS (SELECT DISTINCT label, process_date, loaded_at FROM engagement_history WHERE process_date IS NOT NULL),
n AS (SELECT label, process_date, count(*) AS n_loads FROM loads GROUP BY 1, 2 HAVING count(*) > 1),
sets AS (SELECT label, process_date, loaded_at,
                list(DISTINCT (created_date, n_tweets, n_conversation, focal_conversation, reply_focal, weekday)
                     ORDER BY (created_date, n_tweets, n_conversation, focal_conversation, reply_focal, weekday)) AS s
         FROM engagement_history WHERE process_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT n.label, n.process_date, CAST(n.n_loads AS BIGINT) AS n_loads, count(DISTINCT sets.s) > 1 AS values_differ
FROM n JOIN sets USING (label, process_date) GROUP BY 1, 2, 3
"""

EXPORT_TSV_SQL = f"""
WITH g AS ({DAILY_ENGAGEMENT_SQL})
SELECT coalesce(strftime(process_date, '%Y-%m-%d'), '') || chr(9) || coalesce(strftime(created_date, '%Y-%m-%d'), '')
       || chr(9) || coalesce(CAST(n_tweets AS VARCHAR), '') || chr(9) || coalesce(CAST(n_conversation AS VARCHAR), '')
       || chr(9) || coalesce(CAST(focal_conversation AS VARCHAR), '') || chr(9)
       || coalesce(CAST(reply_focal AS VARCHAR), '') || chr(9) || coalesce(weekday, '') AS line
FROM g
"""

BRONZE_LAND_SQL = """
SELECT extract_date, file_name,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS INTEGER) AS line_no, body
FROM bronze_lines WHERE body <> ''
"""

DAILY_BATCH_RUN_SQL = f"""
WITH silver AS (SELECT * FROM ({BRONZE_TO_SILVER_SQL})
                WHERE process_date = (SELECT max(extract_date) FROM bronze_lines)),
pairs AS ({report_pairs_sql(ACCOUNT_ID, True, "silver")})
SELECT process_date, created_date,
       CAST(count(DISTINCT id) AS BIGINT) AS n_tweets,
       CAST(count(DISTINCT conversation_id) AS BIGINT) AS n_conversation,
       CAST(count(matched) AS BIGINT) AS focal_conversation,
       CAST(count(CASE WHEN in_reply_to_user_id = '{ACCOUNT_ID}' THEN 1 END) AS BIGINT) AS reply_focal,
       strftime(created_date, '%a') AS weekday
FROM pairs GROUP BY process_date, created_date
"""

# The report table after an append or a merge, without the load time of the new rows.
GOLD_TO_DATABASE_SQL = f"""
WITH g AS ({DAILY_ENGAGEMENT_SQL})
SELECT label, process_date, created_date, n_tweets, n_conversation, focal_conversation, reply_focal, weekday
FROM engagement_history
UNION ALL
SELECT '{ACCOUNT_LABEL}', process_date, created_date, n_tweets, n_conversation, focal_conversation, reply_focal,
       weekday FROM g
"""

REPORT_UPSERT_SQL = f"""
WITH g AS ({DAILY_ENGAGEMENT_SQL})
SELECT label, process_date, created_date, n_tweets, n_conversation, focal_conversation, reply_focal, weekday
FROM engagement_history h
WHERE NOT (h.label = '{ACCOUNT_LABEL}' AND h.process_date IN (SELECT process_date FROM g))
   OR h.process_date IS NULL
UNION ALL
SELECT '{ACCOUNT_LABEL}', process_date, created_date, n_tweets, n_conversation, focal_conversation, reply_focal,
       weekday FROM g
"""

REPORT_RECONCILIATION_SQL = f"""
WITH g AS ({DAILY_ENGAGEMENT_SQL}),
latest AS ({REPORT_HISTORY_LATEST_SQL}),
l AS (SELECT * FROM latest WHERE label = '{ACCOUNT_LABEL}' AND process_date IN (SELECT process_date FROM g))
SELECT coalesce(g.process_date, l.process_date) AS process_date,
       CASE WHEN g.process_date IS NULL THEN l.created_date ELSE g.created_date END AS created_date,
       CASE WHEN l.process_date IS NULL THEN 'not_loaded'
            WHEN g.process_date IS NULL THEN 'not_in_lake'
            WHEN g.n_tweets IS NOT DISTINCT FROM l.n_tweets AND g.n_conversation IS NOT DISTINCT FROM l.n_conversation
             AND g.focal_conversation IS NOT DISTINCT FROM l.focal_conversation
             AND g.reply_focal IS NOT DISTINCT FROM l.reply_focal THEN 'match'
            ELSE 'differs' END AS status,
       g.n_tweets, l.n_tweets AS loaded_n_tweets, g.n_conversation, l.n_conversation AS loaded_n_conversation,
       g.focal_conversation, l.focal_conversation AS loaded_focal_conversation,
       g.reply_focal, l.reply_focal AS loaded_reply_focal
FROM g FULL OUTER JOIN l ON g.process_date = l.process_date AND g.created_date IS NOT DISTINCT FROM l.created_date
"""

# '@' and a handle of the erased user, up to the end of the word, is masked in any case.
ERASE_USER_SQL = f"""
WITH h AS (SELECT string_agg(DISTINCT regexp_escape(username), '|') AS names FROM post_users
           WHERE id = '{ERASED_USER_ID}' AND username <> '')
SELECT author_id, conversation_id, created_at, id, nullif(in_reply_to_user_id, '{ERASED_USER_ID}') AS in_reply_to_user_id,
       like_count, quote_count, reply_count, retweet_count,
       CASE WHEN names IS NULL THEN text ELSE regexp_replace(text, '@(' || names || ')\\b', '@user', 'gi') END AS text,
       process_date
FROM posts, h WHERE author_id IS DISTINCT FROM '{ERASED_USER_ID}'
"""
