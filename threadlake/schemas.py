"""Fixed schemas of the lake's layers.

Reading with these schemas instead of inferring them keeps the output stable when a
batch lacks a field (no replies, no data) and skips an inference pass over the input.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Counters of a post, in the order the Silver table lists them.
METRIC_FIELDS = ("like_count", "quote_count", "reply_count", "retweet_count")

# Post fields requested from the search service, in Silver column order.
POST_FIELDS = ("author_id", "conversation_id", "created_at", "id", "in_reply_to_user_id")

USER_FIELDS = ("id", "name", "username")

META_FIELDS = ("newest_id", "next_token", "oldest_id", "result_count")

PUBLIC_METRICS = T.StructType([T.StructField(name, T.LongType()) for name in METRIC_FIELDS])

POST = T.StructType(
    [T.StructField(name, T.StringType()) for name in POST_FIELDS]
    + [T.StructField("public_metrics", PUBLIC_METRICS), T.StructField("text", T.StringType())]
)

USER = T.StructType([T.StructField(name, T.StringType()) for name in USER_FIELDS])

META = T.StructType(
    [
        T.StructField("newest_id", T.StringType()),
        T.StructField("next_token", T.StringType()),
        T.StructField("oldest_id", T.StringType()),
        T.StructField("result_count", T.LongType()),
    ]
)

# One search response page, as landed in Bronze.
PAGE = T.StructType(
    [
        T.StructField("data", T.ArrayType(POST)),
        T.StructField("includes", T.StructType([T.StructField("users", T.ArrayType(USER))])),
        T.StructField("meta", META),
    ]
)

# Silver post rows (without the batch column).
SILVER_POST = T.StructType(
    [T.StructField(name, T.StringType()) for name in POST_FIELDS]
    + [T.StructField(name, T.LongType()) for name in METRIC_FIELDS]
    + [T.StructField("text", T.StringType())]
)

SILVER_USER = USER

# Gold report rows for one account.
REPORT = T.StructType(
    [
        T.StructField("created_date", T.DateType()),
        T.StructField("n_tweets", T.LongType()),
        T.StructField("n_conversation", T.LongType()),
        T.StructField("focal_conversation", T.LongType()),
        T.StructField("reply_focal", T.LongType()),
        T.StructField("weekday", T.StringType()),
    ]
)

REPORT_MEASURES = ("n_tweets", "n_conversation", "focal_conversation", "reply_focal")
