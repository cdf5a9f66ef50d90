"""The engagement report family against reference SQL and hand-computed cases."""

from __future__ import annotations

import datetime as dt

import pytest

from threadlake.operators import engagement as eng
from threadlake.queries import engagement as q
from tests.conftest import assert_same_rows

CASES = [
    (q.daily_engagement, q.DAILY_ENGAGEMENT_SQL),
    (q.daily_engagement_posts, q.DAILY_ENGAGEMENT_POSTS_SQL),
    (q.focal_conversations, q.FOCAL_CONVERSATIONS_SQL),
    (q.engagement_pairs, q.ENGAGEMENT_PAIRS_SQL),
    (q.engagement_all_accounts, q.ENGAGEMENT_ALL_ACCOUNTS_SQL),
    (q.engagement_deduplicated, q.ENGAGEMENT_DEDUPLICATED_SQL),
    (q.engagement_rollup, q.ENGAGEMENT_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_root, odd_root, job, sql, which):
    root = small_root if which == "small" else odd_root
    assert assert_same_rows(job(spark, root), root, sql) > 0


# Hand-made rows covering repeats, null keys, self-replies and bad dates. The account is "7".
EDGE_POSTS = [
    ("1", "7", "c1", "2024-01-06T10:00:00.000Z", None),
    ("2", "7", "c1", "2024-01-06T10:05:00.000Z", "7"),
    ("3", "8", "c1", "2024-01-06T11:00:00.000Z", "7"),
    ("4", "9", "c1", "2024-01-07T00:30:00.000Z", "8"),
    ("5", "8", "c2", "2024-01-07T09:00:00.000Z", "7"),
    ("5", "8", "c2", "2024-01-07T09:00:00.000Z", "7"),
    ("6", None, "c1", "2024-01-07T10:00:00.000Z", "7"),
    ("7", "9", None, "2024-01-07T11:00:00.000Z", None),
    ("8", "7", None, "2024-01-07T12:00:00.000Z", None),
    ("9", "9", "c3", "2024-01-05T23:59:59.000Z", None),
    ("10", "7", "c3", "2024-01-06T08:00:00.000Z", "9"),
    ("11", "8", "c4", "not a date", None),
]


def _edge_frame(spark):
    rows = [
        (i, a, c, t, r, 1, 0, 0, 0, "text", dt.date(2024, 1, 8))
        for (i, a, c, t, r) in EDGE_POSTS
    ]
    schema = (
        "id string, author_id string, conversation_id string, created_at string, "
        "in_reply_to_user_id string, like_count long, quote_count long, reply_count long, "
        "retweet_count long, text string, process_date date"
    )
    return spark.createDataFrame(rows, schema)


def _as_dict(df):
    return {r["created_date"]: tuple(r)[1:] for r in df.collect()}


def test_hand_computed_pairs(spark):
    got = _as_dict(eng.daily_engagement(_edge_frame(spark), "7", batch_cols=()))
    assert got == {
        dt.date(2024, 1, 5): (1, 1, 1, 0, "Fri"),
        dt.date(2024, 1, 6): (4, 2, 2, 3, "Sat"),
        dt.date(2024, 1, 7): (5, 2, 2, 3, "Sun"),
        None: (1, 1, 0, 0, None),
    }


def test_hand_computed_posts(spark):
    got = _as_dict(eng.daily_engagement(_edge_frame(spark), "7", batch_cols=(), counting="posts"))
    assert {d: v[2:4] for d, v in got.items()} == {
        dt.date(2024, 1, 5): (1, 0),
        dt.date(2024, 1, 6): (1, 2),
        dt.date(2024, 1, 7): (1, 2),
        None: (0, 0),
    }


def test_pairs_sum_to_report(spark):
    posts = _edge_frame(spark)
    pairs = eng.engagement_pairs(posts, "7", batch_cols=())
    flags = {
        r["created_date"]: (r["c"], r["r"])
        for r in pairs.groupBy("created_date")
        .agg({"conversation_flag": "sum", "reply_flag": "sum"})
        .withColumnRenamed("sum(conversation_flag)", "c")
        .withColumnRenamed("sum(reply_flag)", "r")
        .collect()
    }
    report = _as_dict(eng.daily_engagement(posts, "7", batch_cols=()))
    assert {d: v[2:4] for d, v in report.items()} == flags


def test_shuffle_joins_give_same_report(spark, monkeypatch):
    import threadlake.operators.joins as joins

    def hints(report):
        return report._jdf.queryExecution().analyzed().toString().count("strategy=broadcast")

    posts = _edge_frame(spark)
    broadcast = eng.daily_engagement(posts, "7")
    monkeypatch.setattr(joins.lookup_join, "__defaults__", ("left", 0))
    monkeypatch.setattr(joins.sized_join, "__defaults__", (0,))
    shuffled = eng.daily_engagement(posts, "7")
    assert hints(shuffled) == hints(broadcast) - 2
    assert sorted(map(tuple, shuffled.collect()), key=str) == sorted(map(tuple, broadcast.collect()), key=str)
