"""Named queries over Silver posts and users: activity, quality, profiles and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlake.operators import activity, approx, profiles, quality, sharing
from threadlake.plans.current import merge_batch
from threadlake.queries.common import ACCOUNT_ID, CREATED_DATE_SQL, VALID_CREATED_AT_SQL
from threadlake.sources.tables import POST_USERS, POSTS, SEARCH_QUERIES, read_table, scratch_dir


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, POSTS)


def _users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, POST_USERS)


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily counter totals, each post once at its highest counters."""
    return activity.daily_metrics(_posts(spark, root))


def standout_posts(spark: SparkSession, root: str) -> DataFrame:
    """Each tracked account's posts with their engagement against what its posts usually draw."""
    return activity.standout_posts(_posts(spark, root), read_table(spark, root, SEARCH_QUERIES))


def posts_pseudonymised(spark: SparkSession, root: str) -> DataFrame:
    """Silver posts for sharing: users and posts under pseudonyms, texts without handles and links."""
    return sharing.pseudonymised(_posts(spark, root), sharing.pseudonym_key())


def hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Posts and active authors per UTC hour of creation."""
    return activity.hourly_volume(_posts(spark, root))


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average daily post volume per day of the week."""
    return activity.weekday_profile(_posts(spark, root))


def posts_week_over_week(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct posts against the same weekday one week earlier."""
    return activity.posts_week_over_week(_posts(spark, root))


def new_authors_daily(spark: SparkSession, root: str) -> DataFrame:
    """First-time and returning authors per creation date."""
    return activity.new_authors_daily(_posts(spark, root))


def batch_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Rows and posts per batch by days between creation and arrival."""
    return activity.batch_lateness(_posts(spark, root))


def top_authors_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten most active authors per creation date."""
    return activity.top_per_day(_posts(spark, root), "author_id")


def top_conversations_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest conversations per creation date."""
    return activity.top_per_day(_posts(spark, root), "conversation_id")


def top_focal_repliers(spark: SparkSession, root: str) -> DataFrame:
    """The twenty users replying most to the tracked account."""
    return activity.top_repliers(_posts(spark, root), ACCOUNT_ID)


def reply_targets_daily(spark: SparkSession, root: str) -> DataFrame:
    """Replies received per user and creation date."""
    return activity.reply_targets_daily(_posts(spark, root))


def hashtag_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags per creation date by distinct posts."""
    return activity.hashtag_counts_daily(_posts(spark, root))


def account_mentions_daily(spark: SparkSession, root: str) -> DataFrame:
    """Posts mentioning a tracked account's handle, per creation date."""
    handles = read_table(spark, root, SEARCH_QUERIES).select("label")
    return activity.account_mentions_daily(_posts(spark, root), handles).select(
        "label", "created_date", "n_posts", "n_authors"
    )


def thread_growth(spark: SparkSession, root: str) -> DataFrame:
    """New and running posts of each conversation by batch."""
    return activity.thread_growth(_posts(spark, root))


def conversation_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per conversation."""
    return activity.conversation_summary(_posts(spark, root), ACCOUNT_ID)


def focal_thread_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, other users' activity in the tracked account's threads."""
    return activity.focal_thread_activity(_posts(spark, root), ACCOUNT_ID)


def focal_response_latency(spark: SparkSession, root: str) -> DataFrame:
    """Time from each thread the account started to the first other user's post."""
    return activity.focal_response_latency(_posts(spark, root), ACCOUNT_ID)


def bad_created_at(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine list of rows with a missing or invalid creation time."""
    return quality.bad_created_at(_posts(spark, root))


def duplicate_posts(spark: SparkSession, root: str) -> DataFrame:
    """Post ids with several rows, exact repeats told from changed copies."""
    return quality.duplicate_posts(_posts(spark, root))


def post_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each post across the batches it arrived in."""
    return quality.post_versions(_posts(spark, root))


def posts_current(spark: SparkSession, root: str) -> DataFrame:
    """Current-posts table: the latest version of every post, merged into a stored table."""
    return merge_batch(_posts(spark, root), scratch_dir(spark, "current-posts"))


def orphan_authors(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, authors without a user row in that batch."""
    return quality.orphan_authors(_posts(spark, root), _users(spark, root))


def orphan_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Conversations whose first post is missing from Silver."""
    return quality.orphan_conversations(_posts(spark, root))


def user_profiles_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest username and display name of every user."""
    return profiles.user_profiles_latest(_users(spark, root))


def username_history(spark: SparkSession, root: str) -> DataFrame:
    """First and last sighting of each user's handles."""
    return profiles.username_history(_users(spark, root))


def posts_with_authors(spark: SparkSession, root: str) -> DataFrame:
    """Posts with the author's username as known at the post's batch."""
    return profiles.posts_with_authors(_posts(spark, root), _users(spark, root))


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user: latest handle, posts written, replies sent and received, active days."""
    return profiles.user_activity(_posts(spark, root), _users(spark, root))


def approx_daily_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimates of daily distinct posts and conversations."""
    return approx.approx_daily_distinct(_posts(spark, root))


def approx_like_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate like quantiles per creation date."""
    return approx.approx_like_quantiles(_posts(spark, root))


def approx_top_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Conversations holding at least one percent of a day's posts."""
    return approx.top_conversation_shares(_posts(spark, root))


_P = f"(SELECT *, {CREATED_DATE_SQL} AS created_date FROM posts)"

DAILY_METRICS_SQL = f"""
WITH g AS (SELECT created_date, id, max(like_count) l, max(quote_count) q, max(reply_count) r,
                  max(retweet_count) t FROM {_P} WHERE id IS NOT NULL GROUP BY ALL)
SELECT created_date, CAST(count(*) AS BIGINT) AS n_posts,
       CAST(coalesce(sum(l), 0) AS BIGINT) AS likes, CAST(coalesce(sum(q), 0) AS BIGINT) AS quotes,
       CAST(coalesce(sum(r), 0) AS BIGINT) AS replies, CAST(coalesce(sum(t), 0) AS BIGINT) AS retweets
FROM g GROUP BY created_date
"""

HOURLY_VOLUME_SQL = f"""
SELECT CAST(date_trunc('hour', CAST(strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP)) AS TIMESTAMPTZ)
         AS hour_start,
       CAST(count(DISTINCT id) AS BIGINT) AS n_posts, CAST(count(DISTINCT author_id) AS BIGINT) AS n_authors
FROM posts WHERE {VALID_CREATED_AT_SQL} GROUP BY 1
"""

WEEKDAY_PROFILE_SQL = f"""
WITH d AS (SELECT created_date, count(DISTINCT id) AS n FROM {_P}
           WHERE created_date IS NOT NULL AND id IS NOT NULL GROUP BY 1)
SELECT strftime(created_date, '%a') AS weekday, CAST(count(*) AS BIGINT) AS n_days,
       CAST(sum(n) AS BIGINT) AS n_posts, sum(n) / count(*) AS avg_posts
FROM d GROUP BY 1
"""

POSTS_WEEK_OVER_WEEK_SQL = f"""
WITH d AS (SELECT created_date, count(DISTINCT id) AS n FROM {_P}
           WHERE created_date IS NOT NULL AND id IS NOT NULL GROUP BY 1)
SELECT a.created_date, CAST(a.n AS BIGINT) AS n_posts, CAST(b.n AS BIGINT) AS prev_week,
       CAST(a.n - b.n AS BIGINT) AS change
FROM d a LEFT JOIN d b ON b.created_date = a.created_date - INTERVAL 7 DAY
"""

NEW_AUTHORS_DAILY_SQL = f"""
WITH r AS (SELECT DISTINCT author_id, created_date FROM {_P}
           WHERE author_id IS NOT NULL AND created_date IS NOT NULL),
f AS (SELECT author_id, min(created_date) AS first_date FROM r GROUP BY 1)
SELECT r.created_date, CAST(count(*) AS BIGINT) AS n_authors,
       CAST(count(*) FILTER (WHERE f.first_date = r.created_date) AS BIGINT) AS n_new,
       CAST(count(*) FILTER (WHERE f.first_date <> r.created_date) AS BIGINT) AS n_returning
FROM r JOIN f USING (author_id) GROUP BY 1
"""

BATCH_LATENESS_SQL = f"""
SELECT process_date, CAST(date_diff('day', created_date, process_date) AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT id) AS BIGINT) AS n_posts
FROM {_P} GROUP BY 1, 2
"""


def _top_sql(key: str, k: int) -> str:
    return f"""
WITH c AS (SELECT created_date, {key}, count(DISTINCT id) AS n FROM {_P}
           WHERE created_date IS NOT NULL AND {key} IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY created_date ORDER BY n DESC, {key}) AS rk FROM c)
SELECT created_date, CAST(rk AS INTEGER) AS rank, {key}, CAST(n AS BIGINT) AS n_posts FROM r WHERE rk <= {k}
"""


TOP_AUTHORS_DAILY_SQL = _top_sql("author_id", 10)
TOP_CONVERSATIONS_DAILY_SQL = _top_sql("conversation_id", 10)

TOP_FOCAL_REPLIERS_SQL = f"""
WITH c AS (SELECT author_id, count(DISTINCT id) AS n FROM posts
           WHERE in_reply_to_user_id = '{ACCOUNT_ID}' AND author_id IS NOT NULL AND author_id <> '{ACCOUNT_ID}'
           GROUP BY 1 HAVING count(DISTINCT id) > 0)
SELECT CAST(rk AS INTEGER) AS rank, author_id, CAST(n AS BIGINT) AS n_replies FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, author_id) AS rk FROM c) WHERE rk <= 20
"""

REPLY_TARGETS_DAILY_SQL = f"""
SELECT created_date, in_reply_to_user_id, CAST(count(DISTINCT id) AS BIGINT) AS n_replies,
       CAST(count(DISTINCT author_id) AS BIGINT) AS n_repliers
FROM {_P} WHERE in_reply_to_user_id IS NOT NULL GROUP BY 1, 2
"""

HASHTAG_COUNTS_DAILY_SQL = f"""
WITH t AS (SELECT created_date, id,
                  unnest(regexp_extract_all(text, '(^|[^A-Za-z0-9_])#([A-Za-z0-9_]+)', 2)) AS tag
           FROM {_P} WHERE created_date IS NOT NULL AND text IS NOT NULL)
SELECT created_date, lower(tag) AS tag, CAST(count(DISTINCT id) AS BIGINT) AS n_posts FROM t GROUP BY 1, 2
"""

ACCOUNT_MENTIONS_DAILY_SQL = f"""
WITH h AS (SELECT DISTINCT label FROM search_queries WHERE label IS NOT NULL),
m AS (SELECT p.created_date, p.id, p.author_id, h.label FROM {_P} p JOIN h
      ON regexp_matches(p.text, '(?i)@' || h.label || '([^A-Za-z0-9_]|$)')
      WHERE p.created_date IS NOT NULL)
SELECT label, created_date, CAST(count(DISTINCT id) AS BIGINT) AS n_posts,
       CAST(count(DISTINCT author_id) AS BIGINT) AS n_authors FROM m GROUP BY 1, 2
"""

THREAD_GROWTH_SQL = """
WITH f AS (SELECT conversation_id, id, min(process_date) AS d FROM posts
           WHERE conversation_id IS NOT NULL AND id IS NOT NULL GROUP BY 1, 2),
n AS (SELECT conversation_id, d AS process_date, count(*) AS new_posts FROM f GROUP BY 1, 2)
SELECT conversation_id, process_date, CAST(new_posts AS BIGINT) AS new_posts,
       CAST(sum(new_posts) OVER (PARTITION BY conversation_id ORDER BY process_date) AS BIGINT) AS total_posts
FROM n
"""

CONVERSATION_SUMMARY_SQL = f"""
SELECT conversation_id, CAST(count(DISTINCT id) AS BIGINT) AS n_posts,
       CAST(count(DISTINCT author_id) AS BIGINT) AS n_authors,
       min(CASE WHEN {VALID_CREATED_AT_SQL} THEN created_at END) AS first_created_at,
       max(CASE WHEN {VALID_CREATED_AT_SQL} THEN created_at END) AS last_created_at,
       coalesce(bool_or(id = conversation_id), false) AS has_root,
       CAST(count(DISTINCT CASE WHEN author_id = '{ACCOUNT_ID}' THEN id END) AS BIGINT) AS focal_posts
FROM posts WHERE conversation_id IS NOT NULL GROUP BY 1
"""

FOCAL_THREAD_ACTIVITY_SQL = f"""
WITH t AS (SELECT process_date, conversation_id, count(*) AS focal_rows FROM posts
           WHERE author_id = '{ACCOUNT_ID}' AND conversation_id IS NOT NULL GROUP BY 1, 2),
o AS (SELECT * FROM posts WHERE author_id IS NOT NULL AND author_id <> '{ACCOUNT_ID}')
SELECT t.process_date, t.conversation_id, CAST(t.focal_rows AS BIGINT) AS focal_rows,
       CAST(count(DISTINCT o.id) AS BIGINT) AS other_posts,
       CAST(count(DISTINCT o.author_id) AS BIGINT) AS other_authors,
       CAST(count(DISTINCT CASE WHEN o.in_reply_to_user_id = '{ACCOUNT_ID}' THEN o.id END) AS BIGINT)
         AS replies_to_focal
FROM t LEFT JOIN o ON o.process_date = t.process_date AND o.conversation_id = t.conversation_id
GROUP BY 1, 2, 3
"""

FOCAL_RESPONSE_LATENCY_SQL = f"""
WITH v AS (SELECT * FROM posts WHERE {VALID_CREATED_AT_SQL}),
r AS (SELECT conversation_id, min(created_at) AS root_created_at FROM v
      WHERE author_id = '{ACCOUNT_ID}' AND id = conversation_id GROUP BY 1),
x AS (SELECT r.conversation_id, min(v.created_at) AS first_response_at FROM r JOIN v
      ON v.conversation_id = r.conversation_id AND v.author_id IS NOT NULL AND v.author_id <> '{ACCOUNT_ID}'
      AND v.created_at >= r.root_created_at GROUP BY 1)
SELECT r.conversation_id, r.root_created_at, x.first_response_at,
       CAST(floor((epoch_ms(strptime(x.first_response_at, '%Y-%m-%dT%H:%M:%S.%gZ'))
          - epoch_ms(strptime(r.root_created_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) / 1000.0) AS BIGINT) AS response_seconds
FROM r LEFT JOIN x USING (conversation_id)
"""

BAD_CREATED_AT_SQL = f"""
SELECT id, process_date, created_at, CAST(count(*) AS BIGINT) AS n_rows FROM posts
WHERE created_at IS NULL OR NOT {VALID_CREATED_AT_SQL} GROUP BY ALL
"""

DUPLICATE_POSTS_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (author_id, conversation_id, created_at, id, in_reply_to_user_id, like_count,
            quote_count, reply_count, retweet_count, text, process_date)) AS BIGINT) AS n_distinct_rows,
       CAST(count(DISTINCT process_date) AS BIGINT) AS n_batches
FROM posts WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

POST_VERSIONS_SQL = """
SELECT id, min(process_date) AS first_process_date, max(process_date) AS last_process_date,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT process_date) AS BIGINT) AS n_batches,
       max(like_count) AS max_like_count, max(quote_count) AS max_quote_count,
       max(reply_count) AS max_reply_count, max(retweet_count) AS max_retweet_count
FROM posts WHERE id IS NOT NULL GROUP BY 1
"""

POSTS_CURRENT_SQL = """
SELECT * FROM posts WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY process_date DESC,
  created_at ASC NULLS FIRST, author_id ASC NULLS FIRST, conversation_id ASC NULLS FIRST,
  in_reply_to_user_id ASC NULLS FIRST, text ASC NULLS FIRST,
  like_count DESC NULLS FIRST, quote_count DESC NULLS FIRST, reply_count DESC NULLS FIRST,
  retweet_count DESC NULLS FIRST) = 1
"""

ORPHAN_AUTHORS_SQL = """
SELECT p.process_date, p.author_id, CAST(count(*) AS BIGINT) AS n_rows FROM posts p
WHERE p.author_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM post_users u WHERE u.id = p.author_id AND u.process_date = p.process_date)
GROUP BY 1, 2
"""

ORPHAN_CONVERSATIONS_SQL = """
SELECT conversation_id, CAST(count(DISTINCT id) AS BIGINT) AS n_posts, min(process_date) AS first_process_date
FROM posts p WHERE conversation_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM posts q WHERE q.id = p.conversation_id)
GROUP BY 1
"""

USER_PROFILES_LATEST_SQL = """
WITH l AS (SELECT id, min(process_date) AS first_process_date, max(process_date) AS last_process_date
           FROM post_users GROUP BY 1),
u AS (SELECT l.*, (SELECT max(username) FROM post_users x WHERE x.id = l.id
                   AND x.process_date = l.last_process_date) AS username FROM l)
SELECT u.id, u.first_process_date, u.last_process_date, u.username,
       (SELECT max(name) FROM post_users x WHERE x.id = u.id AND x.process_date = u.last_process_date
          AND x.username = u.username) AS name
FROM u
"""

USERNAME_HISTORY_SQL = """
SELECT id, username, min(process_date) AS first_seen, max(process_date) AS last_seen,
       CAST(count(*) AS BIGINT) AS n_rows FROM post_users GROUP BY 1, 2
"""

POSTS_WITH_AUTHORS_SQL = """
WITH pr AS (SELECT id AS author_id, process_date AS profile_date, max(username) AS username
            FROM post_users GROUP BY 1, 2),
k AS (SELECT DISTINCT p.author_id, p.process_date, max(pr.profile_date) AS profile_date
      FROM posts p JOIN pr ON pr.author_id = p.author_id AND pr.profile_date <= p.process_date GROUP BY 1, 2)
SELECT p.id, p.process_date, p.author_id, k.profile_date, pr.username
FROM posts p LEFT JOIN k ON k.author_id = p.author_id AND k.process_date = p.process_date
LEFT JOIN pr ON pr.author_id = k.author_id AND pr.profile_date = k.profile_date
"""

USER_ACTIVITY_SQL = f"""
WITH p AS {_P},
a AS (SELECT author_id AS user_id, count(DISTINCT id) AS n_posts,
             count(DISTINCT CASE WHEN in_reply_to_user_id IS NOT NULL THEN id END) AS n_replies_sent,
             min(created_date) AS first_post_date, max(created_date) AS last_post_date
      FROM p WHERE author_id IS NOT NULL GROUP BY 1),
r AS (SELECT in_reply_to_user_id AS user_id, count(DISTINCT id) AS n_replies_received
      FROM posts WHERE in_reply_to_user_id IS NOT NULL GROUP BY 1),
u AS (SELECT id AS user_id, username FROM ({USER_PROFILES_LATEST_SQL})),
ids AS (SELECT user_id FROM a UNION SELECT user_id FROM r UNION SELECT user_id FROM u)
SELECT ids.user_id, u.username,
       CAST(coalesce(a.n_posts, 0) AS BIGINT) AS n_posts,
       CAST(coalesce(a.n_replies_sent, 0) AS BIGINT) AS n_replies_sent,
       CAST(coalesce(r.n_replies_received, 0) AS BIGINT) AS n_replies_received,
       a.first_post_date, a.last_post_date
FROM ids LEFT JOIN a USING (user_id) LEFT JOIN r USING (user_id) LEFT JOIN u USING (user_id)
"""

STANDOUT_POSTS_SQL = f"""
WITH p AS (SELECT author_id AS account_id, id, min(created_at) AS created_at,
                  CAST(coalesce(max(like_count), 0) + coalesce(max(quote_count), 0) + coalesce(max(reply_count), 0)
                       + coalesce(max(retweet_count), 0) AS BIGINT) AS engagement
           FROM posts WHERE author_id IN (SELECT account_id FROM search_queries) AND {VALID_CREATED_AT_SQL} GROUP BY 1, 2),
u AS (SELECT *, CAST(median(engagement) OVER (PARTITION BY account_id ORDER BY created_at, id
                                              ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS DOUBLE) AS usual FROM p)
SELECT account_id, id, created_at, engagement, usual, (engagement + 1) / (usual + 1) AS times_usual FROM u
"""
