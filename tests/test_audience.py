"""Audiences, cohorts, trends, reply trees and JSON output against reference SQL and hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows
from threadlake.operators.threads import reply_trees
from threadlake.queries import audience as q

CASES = [
    (q.audience_overlap, q.AUDIENCE_OVERLAP_SQL),
    (q.author_retention, q.AUTHOR_RETENTION_SQL),
    (q.trending_hashtags, q.TRENDING_HASHTAGS_SQL),
    (q.reply_trees, q.REPLY_TREES_SQL),
    (q.silver_to_json, q.SILVER_TO_JSON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_root, odd_root, job, sql, which):
    root = small_root if which == "small" else odd_root
    assert assert_same_rows(job(spark, root), root, sql) > 0


def test_deep_thread_is_followed_to_its_top(spark):
    # Made-up thread: "a" and "b" answer each other 40 times; "c" answers somebody who never posted.
    schema = (
        "author_id string, conversation_id string, created_at string, id string, in_reply_to_user_id string, "
        "like_count long, quote_count long, reply_count long, retweet_count long, text string, process_date date"
    )
    users = ["a", "b"] * 20
    rows = [
        (user, "t", f"2024-03-01T10:00:{i:02d}.000Z", f"p{i:02d}", users[i - 1] if i else None, 0, 0, 0, 0, "x", dt.date(2024, 3, 1))
        for i, user in enumerate(users)
    ]
    rows.append(("c", "t", "2024-03-01T11:00:00.000Z", "q", "nobody", 0, 0, 0, 0, "x", dt.date(2024, 3, 1)))
    got = {r["id"]: tuple(r)[2:] for r in reply_trees(spark.createDataFrame(rows, schema)).collect()}
    assert got.pop("q") == (None, 0, "q", 0)
    assert got == {f"p{i:02d}": (f"p{i - 1:02d}" if i else None, i, "p00", int(i < 39)) for i in range(40)}


def test_replies_find_posts_of_earlier_hours(spark):
    # Made-up thread: "a" posts in hours 8 and 10, "b" answers "a" before, between and after, up to the next day.
    schema = (
        "author_id string, conversation_id string, created_at string, id string, in_reply_to_user_id string, "
        "like_count long, quote_count long, reply_count long, retweet_count long, text string, process_date date"
    )
    times = {
        "r0": ("b", "01T07:59:59"), "p1": ("a", "01T08:00:00"), "p2": ("a", "01T08:30:00"), "r1": ("b", "01T08:10:00"),
        "r2": ("b", "01T09:00:00"), "r3": ("b", "01T10:05:00"), "p3": ("a", "01T10:10:00"), "r4": ("b", "01T10:15:00"), "r5": ("b", "02T00:00:00"),
    }
    rows = [
        (user, "t", f"2024-03-{at}.000Z", post, "a" if user == "b" else None, 0, 0, 0, 0, "x", dt.date(2024, 3, 2))
        for post, (user, at) in times.items()
    ]
    got = {r["id"]: r["parent_id"] for r in reply_trees(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"r0": None, "p1": None, "p2": None, "p3": None, "r1": "p1", "r2": "p2", "r3": "p2", "r4": "p3", "r5": "p3"}
