"""Activity, quality and profile queries against reference SQL; sketches against exact counts."""

from __future__ import annotations

import math

import pytest

from threadlake.queries import activity as q
from threadlake.queries.common import CREATED_DATE_SQL
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (q.daily_metrics, q.DAILY_METRICS_SQL),
    (q.hourly_volume, q.HOURLY_VOLUME_SQL),
    (q.standout_posts, q.STANDOUT_POSTS_SQL),
    (q.weekday_profile, q.WEEKDAY_PROFILE_SQL),
    (q.posts_week_over_week, q.POSTS_WEEK_OVER_WEEK_SQL),
    (q.new_authors_daily, q.NEW_AUTHORS_DAILY_SQL),
    (q.batch_lateness, q.BATCH_LATENESS_SQL),
    (q.top_authors_daily, q.TOP_AUTHORS_DAILY_SQL),
    (q.top_conversations_daily, q.TOP_CONVERSATIONS_DAILY_SQL),
    (q.top_focal_repliers, q.TOP_FOCAL_REPLIERS_SQL),
    (q.reply_targets_daily, q.REPLY_TARGETS_DAILY_SQL),
    (q.hashtag_counts_daily, q.HASHTAG_COUNTS_DAILY_SQL),
    (q.account_mentions_daily, q.ACCOUNT_MENTIONS_DAILY_SQL),
    (q.thread_growth, q.THREAD_GROWTH_SQL),
    (q.conversation_summary, q.CONVERSATION_SUMMARY_SQL),
    (q.focal_thread_activity, q.FOCAL_THREAD_ACTIVITY_SQL),
    (q.focal_response_latency, q.FOCAL_RESPONSE_LATENCY_SQL),
    (q.bad_created_at, q.BAD_CREATED_AT_SQL),
    (q.duplicate_posts, q.DUPLICATE_POSTS_SQL),
    (q.post_versions, q.POST_VERSIONS_SQL),
    (q.posts_current, q.POSTS_CURRENT_SQL),
    (q.orphan_authors, q.ORPHAN_AUTHORS_SQL),
    (q.orphan_conversations, q.ORPHAN_CONVERSATIONS_SQL),
    (q.user_profiles_latest, q.USER_PROFILES_LATEST_SQL),
    (q.username_history, q.USERNAME_HISTORY_SQL),
    (q.posts_with_authors, q.POSTS_WITH_AUTHORS_SQL),
    (q.user_activity, q.USER_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, job, sql):
    assert assert_same_rows(job(spark, odd_root), odd_root, sql) >= 0


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_reference_sql_small(spark, small_root, job, sql):
    assert assert_same_rows(job(spark, small_root), small_root, sql) > 0


def _exact_daily(root):
    _, rows = duck_rows(
        root,
        f"""SELECT {CREATED_DATE_SQL} AS d, count(DISTINCT id), count(DISTINCT conversation_id)
            FROM posts GROUP BY 1""",
    )
    return {r[0]: (r[1], r[2]) for r in rows}


def _within(estimate, exact):
    if exact < 100:
        return abs(estimate - exact) <= 2
    return abs(estimate - exact) <= 0.05 * exact


def test_approx_daily_distinct_error_bound(spark, odd_root):
    exact = _exact_daily(odd_root)
    got = {r[0]: (r[1], r[2]) for r in q.approx_daily_distinct(spark, odd_root).collect()}
    assert set(got) == set(exact)
    for day, (posts, convs) in got.items():
        assert _within(posts, exact[day][0]) and _within(convs, exact[day][1]), day


def test_approx_like_quantiles_rank_bound(spark, odd_root):
    _, rows = duck_rows(
        odd_root,
        f"""SELECT d, list(l ORDER BY l) FROM (
              SELECT {CREATED_DATE_SQL} AS d, id, max(like_count) AS l FROM posts
              WHERE id IS NOT NULL GROUP BY 1, 2) WHERE d IS NOT NULL AND l IS NOT NULL GROUP BY 1""",
    )
    exact = {r[0]: r[1] for r in rows}
    got = q.approx_like_quantiles(spark, odd_root).collect()
    assert {r["created_date"] for r in got} == set(exact)
    for r in got:
        values = exact[r["created_date"]]
        n = len(values)
        assert r["n_posts"] == n
        slack = math.ceil(0.01 * n)
        for qv, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            pos = math.ceil(qv * n)
            lo, hi = values[max(pos - 1 - slack, 0)], values[min(pos - 1 + slack, n - 1)]
            assert lo <= r[name] <= hi, (r["created_date"], name)


def test_approx_top_conversations_bounds(spark, odd_root):
    _, rows = duck_rows(
        odd_root,
        f"""WITH p AS (SELECT {CREATED_DATE_SQL} AS d, * FROM posts WHERE id IS NOT NULL),
            day AS (SELECT d, count(DISTINCT id) AS n FROM p WHERE d IS NOT NULL GROUP BY 1),
            c AS (SELECT d, conversation_id, count(DISTINCT id) AS n FROM p
                  WHERE d IS NOT NULL AND conversation_id IS NOT NULL GROUP BY 1, 2)
            SELECT c.d, c.conversation_id, c.n, day.n FROM c JOIN day USING (d)""",
    )
    got = {(r[0], r[1]): r[2] for r in q.approx_top_conversations(spark, odd_root).collect()}
    for day, conv, n, day_n in rows:
        share = n / day_n
        if share >= 0.01:
            assert (day, conv) in got
            assert abs(got[(day, conv)] - n) <= 0.001 * day_n
        if share < 0.009:
            assert (day, conv) not in got


def test_response_latency_is_in_whole_seconds(spark):
    from threadlake.operators.activity import focal_response_latency

    rows = [("a", "1", "1", "2024-03-01T10:00:00.900Z"), ("b", "2", "1", "2024-03-01T10:00:01.100Z"),
            ("a", "3", "3", "2024-03-01T10:00:00.100Z"), ("b", "4", "3", "2024-03-01T10:00:02.200Z")]
    posts = spark.createDataFrame(rows, "author_id string, id string, conversation_id string, created_at string")
    got = {r["conversation_id"]: r["response_seconds"] for r in focal_response_latency(posts, "a").collect()}
    assert got == {"1": 0, "3": 2}
