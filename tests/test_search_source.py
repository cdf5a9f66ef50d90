"""The paged search data source against a made-up service."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from urllib.parse import parse_qs, urlparse

import pytest

from threadlake.plans.fetch import fetch_pages, search_to_bronze
from threadlake.sources import search
from threadlake.sources.search import hour_slices, request_url

UTC = dt.timezone.utc


def _queries(spark, rows):
    return spark.createDataFrame(
        rows, "query_id long, query string, label string, start_time timestamp, end_time timestamp, max_pages int, page_size int"
    )


def test_slices_and_encoding():
    start, end = dt.datetime(2024, 3, 1, 0, 30, tzinfo=UTC), dt.datetime(2024, 3, 1, 2, 15, tzinfo=UTC)
    assert [(a.hour, a.minute, b.hour, b.minute) for a, b in hour_slices(start, end)] == [(0, 30, 1, 0), (1, 0, 2, 0), (2, 0, 2, 15)]
    url = request_url("https://api.example.com", "a&b #c", 10, start, end, None)
    assert parse_qs(urlparse(url).query)["query"] == ["a&b #c"]
    assert "query=a%26b%20%23c&max_results=10" in url


def test_paging_stops(spark):
    t0, t1 = dt.datetime(2024, 3, 1, 10, tzinfo=UTC), dt.datetime(2024, 3, 1, 11, tzinfo=UTC)
    queries = _queries(spark, [(1, "seven pages", "a", t0, t1, 5, 10), (2, "seven pages", "b", t0, t1, None, 10),
                               (3, "loop", "c", t0, t1, None, 10), (4, "busy once", "d", t0, t1, None, 10),
                               (5, "once", "e", t0, t1, 5, 10)])
    pages = fetch_pages(spark, queries, "https://api.example.com", fetcher="tests.fake_search:fetch")
    counts = {r["query_id"]: r["count"] for r in pages.groupBy("query_id").count().collect()}
    assert counts == {1: 5, 2: 7, 3: 2, 4: 1, 5: 1}


def test_lasting_error_fails_the_job(spark):
    t0, t1 = dt.datetime(2024, 3, 1, 10, tzinfo=UTC), dt.datetime(2024, 3, 1, 11, tzinfo=UTC)
    queries = _queries(spark, [(4, "error", "d", t0, t1, None, 10)])
    with pytest.raises(Exception, match="status 503"):
        fetch_pages(spark, queries, "https://api.example.com", fetcher="tests.fake_search:fetch").collect()


def test_recorded_runs_are_replayed_in_small_batches(tmp_path):
    """Made-up responses of fifty runs with one page each."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    from threadlake.sources.search import ArchiveTask, SearchReader

    at = dt.datetime(2024, 3, 1, 12)
    response = {"response_id": 1, "request_token": None, "status": 200, "fetched_at": at, "body": '{"meta": {}}'}
    runs = [{"run_id": i, "query_id": 1, "slice_start": at, "slice_end": at, "max_pages": None, "responses": [response]} for i in range(50)]
    pq.write_table(pa.Table.from_pylist(runs), tmp_path / "runs.parquet")
    batches = list(SearchReader({"archive": "[]"}).read(ArchiveTask(f"{tmp_path}/runs.parquet")))
    assert max(batch.num_rows for batch in batches) <= 16
    assert [i for batch in batches for i in batch.column("run_id").to_pylist()] == list(range(50))


def test_recorded_requests_are_asked_again_without_a_pause(monkeypatch):
    pauses = []
    monkeypatch.setattr(search.time, "sleep", pauses.append)
    assert list(search.follow_cursor(search.replay([]), None, 1000, 0, "stop")) == []
    assert pauses == []
