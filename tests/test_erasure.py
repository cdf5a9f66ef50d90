"""Erasing a user: nothing of theirs stays in any layer, and nothing else changes."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from tests.conftest import assert_same_rows
from threadlake.operators.erasure import posts_without_user
from threadlake.queries import reports as q

D1, D2, D3 = (dt.date(2024, 3, day) for day in (1, 2, 3))
LINES = "extract_date date, file_name string, line_no int, body string"


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_root, odd_root, which):
    root = small_root if which == "small" else odd_root
    assert assert_same_rows(q.erase_user(spark, root), root, q.ERASE_USER_SQL) > 0


def test_mentions_end_with_the_word(spark):
    texts = {
        "hi @Ann, @ann_b and @ann": "hi @user, @ann_b and @user",
        "@ann@ANN x@ann.": "@user@user x@user.",
        "@anné ann @ an": "@useré ann @ an",
        None: None,
    }
    rows = [("1", None, text) for text in texts]
    posts = spark.createDataFrame(rows, "author_id string, in_reply_to_user_id string, text string").coalesce(1)
    once = posts_without_user(posts, "9", ["ann"])
    assert [r["text"] for r in once.collect()] == list(texts.values())
    assert posts_without_user(once, "9", ["ann"]).collect() == once.collect()
    assert posts_without_user(posts, "9", []).collect() == posts.collect()


def _post(post, author, text="x", **more):
    # A made-up post.
    return {"id": post, "author_id": author, "conversation_id": "c", "created_at": "2024-03-01T08:00:00.000Z", "text": text,
            "public_metrics": {"like_count": 3, "impression_count": 12345678901}, **more}


def _page(posts, users):
    page = {"data": posts, "includes": {"users": [{"id": u, "username": n, "name": "é"} for u, n in users]}, "meta": {"result_count": 1}}
    return json.dumps(page, ensure_ascii=False)


def _files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(folder) for name in names if name.startswith("part-") or name.endswith(".json")}
