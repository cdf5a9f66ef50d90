"""Search planning and cursor-walk queries against reference SQL."""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

import pytest

from threadlake.operators import search as ops
from threadlake.queries import search as q
from tests.conftest import assert_same_rows

CASES = [
    (q.time_slices, q.TIME_SLICES_SQL),
    (q.search_requests, q.SEARCH_REQUESTS_SQL),
    (q.missing_slices, q.MISSING_SLICES_SQL),
    (q.fetch_health, q.FETCH_HEALTH_SQL),
    (q.cursor_walk, q.CURSOR_WALK_SQL),
    (q.slice_coverage_daily, q.SLICE_COVERAGE_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_root, odd_root, job, sql, which):
    root = small_root if which == "small" else odd_root
    assert assert_same_rows(job(spark, root), root, sql) > 0


def test_query_parameter_round_trips(spark):
    queries = spark.createDataFrame(
        [(1, "  a&b #c ~*+é東京 \"q\"  ", 10, dt.datetime(2024, 3, 1, 0, 30, tzinfo=dt.timezone.utc),
          dt.datetime(2024, 3, 1, 2, 0, tzinfo=dt.timezone.utc))],
        "query_id long, query string, page_size int, start_time timestamp, end_time timestamp",
    )
    rows = ops.search_requests(queries).orderBy("slice_start").collect()
    assert len(rows) == 2
    request = rows[0]["request"]
    params = request.split("&")
    assert params[0].startswith("query=")
    assert unquote(params[0][len("query="):]) == "  a&b #c ~*+é東京 \"q\"  "
    assert request.endswith("&start_time=2024-03-01T00:30:00Z&end_time=2024-03-01T01:00:00Z")


def _responses(spark, rows):
    # Made-up cursor responses for one run of one query.
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    data = [
        (i + 1, 1, 1, base, base, tok, status, 10 if status == 200 else None, nxt, base + dt.timedelta(seconds=i))
        for i, (tok, status, nxt) in enumerate(rows)
    ]
    schema = (
        "response_id long, run_id long, query_id long, slice_start timestamp, slice_end timestamp, "
        "request_token string, status int, result_count int, next_token string, fetched_at timestamp"
    )
    return spark.createDataFrame(data, schema)


def _walk(spark, rows, max_pages):
    queries = spark.createDataFrame([(1, max_pages)], "query_id long, max_pages int")
    return [(r["page_no"], r["request_token"], r["stop_reason"]) for r in
            ops.cursor_walk(_responses(spark, rows), queries).orderBy("page_no").collect()]


def test_walk_stops(spark):
    chain = [(None, 200, "t1"), ("t1", 200, "t2"), ("t2", 200, "t3"), ("t3", 200, None)]
    assert _walk(spark, chain, None)[-1] == (4, "t3", "end")
    assert _walk(spark, chain, 2) == [(1, None, None), (2, "t1", "cap")]
    loop = [(None, 200, "t1"), ("t1", 200, "t1")]
    assert _walk(spark, loop, None)[-1] == (2, "t1", "repeat")
    retry = [(None, 200, "t1"), ("t1", 503, None), ("t1", 200, "")]
    assert _walk(spark, retry, 5) == [(1, None, None), (2, "t1", "end")]
    lost = [(None, 200, "t1"), ("t1", 429, None)]
    assert _walk(spark, lost, 5) == [(1, None, "unanswered")]


def test_long_walk_takes_few_rounds(spark, monkeypatch):
    n = 1000
    tokens = [None, *(f"t{i}" for i in range(1, n))]
    chain = [(token, 200, after) for token, after in zip(tokens, [*tokens[1:], "t400"], strict=True)]
    rounds = []
    frame = type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df: rounds.append(1) or checkpoint(df))
    walk = _walk(spark, chain, None)
    assert [page for page, _, _ in walk] == list(range(1, n + 1))
    assert [token for _, token, _ in walk] == tokens
    assert [reason for _, _, reason in walk] == [None] * (n - 1) + ["repeat"]
    assert len(rounds) <= 2 * 11 + 1
