"""Pseudonymised posts: traceable for readers, not to be traced back without the key."""

from __future__ import annotations

import os
import re

from threadlake.operators.sharing import pseudonymised
from threadlake.sources.tables import read_table

COLUMNS = "author_id string, conversation_id string, id string, in_reply_to_user_id string, text string, like_count long"


def test_masked_texts(spark):
    texts = {
        "see HTTPS://x.y/a?b=@c\tand @Me_1!": "see [link]\tand @user!",
        "http://a\nhttp://": "[link]\n[link]",
        "a@b @ @é http:/x": "a@user @ @é http:/x",
        None: None,
    }
    posts = spark.createDataFrame([("1", "2", "2", None, text, 3) for text in texts], COLUMNS)
    assert [r["text"] for r in pseudonymised(posts, b"key").collect()] == list(texts.values())


def test_ids_stay_traceable(spark):
    posts = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "posts").coalesce(1)
    shared = pseudonymised(posts, b"key")
    before, after = posts.collect(), shared.collect()
    assert len(before) == len(after) and shared.columns == posts.columns
    for pair in (("author_id", "in_reply_to_user_id"), ("id", "conversation_id")):
        names = {(a[c], b[c]) for a, b in zip(before, after, strict=True) for c in pair}
        assert len(names) == len({old for old, _ in names}) == len({new for _, new in names})
        assert all((old is None) == (new is None) for old, new in names)
        assert all(re.fullmatch("[up][0-9a-f]{32}", new) for _, new in names if new)
    assert all(a["like_count"] == b["like_count"] and a["created_at"] == b["created_at"] for a, b in zip(before, after, strict=True))
    assert shared.collect() == pseudonymised(posts, b"key").collect() != pseudonymised(posts, b"other").collect()
    assert "key" not in shared._jdf.queryExecution().toString().lower().replace("keys", "")
