"""Streaming jobs: restarts resume without loss or repeats; late files update Gold."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from threadlake.operators.engagement import daily_engagement
from threadlake.streaming import silver

SCHEMA = (
    "author_id string, conversation_id string, created_at string, id string, in_reply_to_user_id string, "
    "like_count long, quote_count long, reply_count long, retweet_count long, text string, process_date date"
)


def _rows(day, specs):
    return [(a, c, f"2024-03-0{day}T10:00:00.000Z", i, r, 0, 0, 0, 0, "t", dt.date(2024, 3, day)) for a, c, i, r in specs]


def _arrive(spark, src, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(src)


def test_first_arrivals_survive_restart(spark):
    base = tempfile.mkdtemp(prefix="dedup-")
    src, out, ck = (os.path.join(base, p) for p in ("src", "out", "ck"))
    _arrive(spark, src, _rows(1, [("u1", "c1", "p1", None), ("u1", "c1", "p1", None), ("u2", "c1", "p2", "u1")]))
    schema = spark.read.parquet(src).schema
    silver.first_arrivals(silver.silver_stream(spark, src, schema), out, ck).awaitTermination()
    _arrive(spark, src, _rows(2, [("u1", "c1", "p1", None), ("u3", "c2", "p3", None)]))
    silver.first_arrivals(silver.silver_stream(spark, src, schema), out, ck).awaitTermination()
    got = sorted(map(tuple, silver.read_arrivals(spark, out).collect()))
    assert got == [("p1", dt.date(2024, 3, 1)), ("p2", dt.date(2024, 3, 1)), ("p3", dt.date(2024, 3, 2))]


def test_engagement_stream_equals_batch_report(spark):
    base = tempfile.mkdtemp(prefix="eng-")
    src, store, gold, ck = (os.path.join(base, p) for p in ("src", "store", "gold", "ck"))
    first = _rows(1, [("u2", "c1", "p2", "7"), ("u3", "c1", "p3", None)])
    late = _rows(1, [("7", "c1", "p1", None)])  # the account's post arrives in a later increment
    _arrive(spark, src, first)
    schema = spark.read.parquet(src).schema
    silver.maintain_engagement(silver.silver_stream(spark, src, schema), store, gold, ck, "7").awaitTermination()
    _arrive(spark, src, late)
    silver.maintain_engagement(silver.silver_stream(spark, src, schema), store, gold, ck, "7").awaitTermination()
    got = spark.read.parquet(gold).select("process_date", "created_date", "n_tweets", "focal_conversation", "reply_focal")
    want = daily_engagement(spark.createDataFrame(first + late, SCHEMA), "7").select(
        "process_date", "created_date", "n_tweets", "focal_conversation", "reply_focal"
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert sorted(map(tuple, got.collect()))[0][3] == 2


def test_thread_alert_fires_once(spark):
    base = tempfile.mkdtemp(prefix="alerts-")
    src, alerts, ck = (os.path.join(base, p) for p in ("src", "alerts", "ck"))
    _arrive(spark, src, _rows(1, [("u", "c1", f"r{i}", "x") for i in range(2)]))
    schema = spark.read.parquet(src).schema
    silver.thread_alerts(silver.silver_stream(spark, src, schema), alerts, ck).awaitTermination()
    _arrive(spark, src, _rows(2, [("u", "c1", "r1", "x"), ("u", "c1", "r2", "x")]))
    _arrive(spark, src, _rows(3, [("u", "c1", "r3", "x")]))
    silver.thread_alerts(silver.silver_stream(spark, src, schema), alerts, ck).awaitTermination()
    assert [tuple(r) for r in silver.read_alerts(spark, alerts, threshold=3).collect()] == [("c1", dt.date(2024, 3, 2), 3)]


@pytest.mark.parametrize("per_trigger", [1, 2, 60])
def test_results_do_not_depend_on_trigger_size(spark, per_trigger):
    base = tempfile.mkdtemp(prefix="triggers-")
    src = os.path.join(base, "src")
    replies = [("u", "c1", f"r{i}", "x") for i in range(5)]
    # The second date arrives in two files; one post comes back on the third.
    for day, rows in ((1, replies[:2]), (2, replies[1:3]), (2, replies[3:4]), (3, replies[3:5])):
        _arrive(spark, src, _rows(day, rows))
    created = ["2024-03-01T10:59:59.999Z", "2024-03-01T11:00:00.000Z", "2024-04-29T00:00:00.000Z", None]
    last = [("u", "c2", at, f"h{i}", None, 0, 0, 0, 0, "t", dt.date(2024, 4, 30)) for i, at in enumerate(created)]
    _arrive(spark, src, last)
    schema = spark.read.parquet(src).schema

    def run(job):
        out = os.path.join(base, job.__name__)
        job(silver.silver_stream(spark, src, schema, per_trigger), out, out + "-checkpoint").awaitTermination()
        return out

    found = {r[0]: r[1].day for r in silver.read_arrivals(spark, run(silver.first_arrivals)).where("id like 'r%'").collect()}
    assert found == {"r0": 1, "r1": 1, "r2": 2, "r3": 2, "r4": 3}
    alerts = silver.read_alerts(spark, run(silver.thread_alerts), threshold=3)
    assert [tuple(r) for r in alerts.collect()] == [("c1", dt.date(2024, 3, 2), 4)]
    hours = spark.read.parquet(run(silver.hourly_counts))
    # r0 to r4 were created at 10:00 of the day they carry; r1 and r3 carry two.
    assert sorted(r[0] for r in hours.select("n_posts").collect()) == [2, 2, 3]
    late = spark.read.parquet(run(silver.late_posts))
    assert sorted(r[0] for r in late.select("id").collect()) == ["h0", "h1"]
