"""Posts made fit for sharing: users and posts under pseudonyms, texts without handles and links."""

from __future__ import annotations

import hmac
import os
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_VARIABLE = "PSEUDONYM_KEY"


def pseudonym_key() -> bytes:
    """The secret key from the environment variable PSEUDONYM_KEY; without it, a new one that nobody keeps."""
    return os.environ.get(KEY_VARIABLE, "").encode() or secrets.token_bytes(32)


def masked_text(text: Column) -> Column:
    """``text`` with every link as ``[link]`` and then every handle as ``@user``."""
    return F.regexp_replace(F.regexp_replace(text, r"(?i)https?://[^ \t\n\r]*", "[link]"), "@[A-Za-z0-9_]+", "@user")


def pseudonymised(posts: DataFrame, key: bytes) -> DataFrame:
    """``posts`` with pseudonyms for the ids of users and posts, and masked texts; all other columns stay.

    The same key gives the same pseudonyms, so replies and threads stay traceable, across runs too. The key travels inside the function that
    computes them: a key in a column expression would show in plans and event logs.
    """

    def named(kind: str):
        def name(ids: pd.Series) -> pd.Series:
            known = {i: kind + hmac.digest(key, f"{kind}:{i}".encode(), "sha256").hex()[:32] for i in ids.dropna().unique()}
            return pd.Series([known.get(i) for i in ids], dtype=object)

        return F.pandas_udf(name, "string")

    user, post = named("u"), named("p")
    changed = {
        "author_id": user("author_id"), "in_reply_to_user_id": user("in_reply_to_user_id"),
        "id": post("id"), "conversation_id": post("conversation_id"), "text": masked_text(F.col("text")),
    }
    return posts.withColumns(changed)
