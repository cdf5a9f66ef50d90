"""A Spark data source for the recent-search API with cursor pagination.

``spark.read.format("threadlake_search")`` returns one row per fetched response page:
``(query_id, run_id, slice_start, slice_end, started_at, page_no, status, body)``. Work is split into one
input partition per (query, one-hour time slice), so executors fetch slices in parallel;
within a slice the cursor is followed sequentially, as the API requires.

Options:

- ``queries``: JSON list of ``{"query_id", "query", "start_time", "end_time",
  "max_pages", "page_size"}`` (times ISO-8601 UTC; ``max_pages`` null = uncapped);
- ``base_url``: service root, e.g. ``https://api.example.com``;
- ``post_fields``, ``user_fields``: comma-separated fields to request; ``page_schema`` gives the schema of such pages;
- ``token_env``: name of the environment variable holding the bearer token on the
  executors - the token itself never appears in options, plans or logs;
- ``fetcher``: optional ``module:function`` taking ``(url, headers)`` and returning
  ``(status, body)``; the default uses ``urllib``;
- ``archive``: JSON list of files with recorded runs (see ``threadlake.plans.fetch.record_runs``), which are
  followed in place of the service, one input partition per file;
- ``unanswered``: ``fail`` (default) or ``stop``: whether a request without an answer fails the job or ends its slice;
- ``push_filters``: ``true`` lets filters on the query and the slice choose what is fetched. Spark must have
  ``spark.sql.python.filterPushdown.enabled`` on.

Paging stops at the end of the results (no or empty ``next_token``), at the page cap or when
a token repeats. A busy or failing service is asked again, up to ``attempts`` times with waits that double
from ``retry_seconds``. Each Spark action refetches, so land the pages in Bronze once and read them from there.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import operator
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import datasource as ds
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from threadlake.schemas import META, POST, USER

SEARCH_PATH = "/2/tweets/search/recent"

# Fields requested with every search.
REQUEST_FIELDS = {
    "expansions": "author_id",
    "tweet.fields": "conversation_id,created_at,id,in_reply_to_user_id,public_metrics,text",
    "user.fields": "id,name,username",
}

SCHEMA = (
    "query_id bigint, run_id bigint, slice_start timestamp, slice_end timestamp, started_at timestamp, "
    "page_no int, status int, body string"
)

_INSTANT = pa.timestamp("us", "UTC")
_ARROW_SCHEMA = pa.schema({
    "query_id": pa.int64(), "run_id": pa.int64(), "slice_start": _INSTANT, "slice_end": _INSTANT, "started_at": _INSTANT,
    "page_no": pa.int32(), "status": pa.int32(), "body": pa.string(),
})

# Asks for the next page: (cursor token or None) -> (status, body).
Fetch = Callable[[str | None], tuple[int, str]]


def page_schema(post_fields: str | None = None, user_fields: str | None = None) -> T.StructType:
    """Schema of the pages of a search for these comma-separated fields; all known ones by default."""
    chosen = lambda kind, names: T.StructType([f for f in kind.fields if names is None or f.name in names.split(",")])
    users = T.StructType([T.StructField("users", T.ArrayType(chosen(USER, user_fields)))])
    return T.StructType(
        [T.StructField("data", T.ArrayType(chosen(POST, post_fields))), T.StructField("includes", users), T.StructField("meta", META)]
    )


def _parse_time(value: str) -> dt.datetime:
    return dt.datetime.fromisoformat(value.replace("Z", "+00:00")).astimezone(dt.timezone.utc)


def _iso(value: dt.datetime) -> str:
    return value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def hour_slices(start: dt.datetime, end: dt.datetime) -> list[tuple[dt.datetime, dt.datetime]]:
    """The half-open window [start, end) cut at every whole UTC hour."""
    out = []
    cursor = start
    while cursor < end:
        next_hour = cursor.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
        piece_end = min(next_hour, end)
        out.append((cursor, piece_end))
        cursor = piece_end
    return out


def request_url(
    base_url: str, query: str, page_size: int, start: dt.datetime, end: dt.datetime, token: str | None, fields: dict[str, str] = REQUEST_FIELDS
) -> str:
    """The request URL; every parameter is percent-encoded, so '&' or '#' cannot split it."""
    params = [("query", query), ("max_results", str(page_size))]
    params += list(fields.items())
    params += [("start_time", _iso(start)), ("end_time", _iso(end))]
    if token:
        params.append(("next_token", token))
    encoded = "&".join(f"{k}={urllib.parse.quote(v, safe='-._~' if k == 'query' else '-._~,')}" for k, v in params)
    return f"{base_url.rstrip('/')}{SEARCH_PATH}?{encoded}"


def http_fetch(url: str, headers: dict[str, str]) -> tuple[int, str]:
    """GET ``url``; returns the status and the body text (also for HTTP errors)."""
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=60) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", "replace")


def _load_fetcher(spec: str | None):
    if not spec:
        return http_fetch
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def follow_cursor(fetch: Fetch, max_pages: int | None, attempts: int, retry_seconds: float, unanswered: str) -> Iterator[tuple[int, str]]:
    """(page number, body) of every page from the first request on, along the cursor tokens."""
    token, requested = None, set()
    page_no = 0
    while True:
        page_no += 1
        for attempt in range(attempts):
            if attempt and retry_seconds:
                time.sleep(retry_seconds * 2 ** (attempt - 1))
            status, body = fetch(token)
            if status != 429 and status < 500:
                break
        if status != 200:
            if unanswered == "stop":
                return
            # A gap must not look like a finished fetch.
            raise RuntimeError(f"search request failed with status {status}")
        yield page_no, body
        try:
            token = (json.loads(body).get("meta") or {}).get("next_token")
        except (ValueError, AttributeError):
            return
        if not token or (max_pages is not None and page_no >= max_pages) or token in requested:
            return
        requested.add(token)


def replay(responses: list[dict]) -> Fetch:
    """Answers requests from recorded responses: each failure once, in order, then the last good answer.

    A request that was never answered keeps failing, with status 504 where nothing at all came back.
    """
    by_token = defaultdict(list)
    for response in sorted(responses, key=lambda r: (r["fetched_at"], -r["response_id"])):
        by_token[response["request_token"]].append(response)
    pending = {}
    for token, found in by_token.items():
        good = [r for r in found if r["status"] == 200]
        pending[token] = [r for r in found if r["status"] != 200] + good[-1:]

    def fetch(token: str | None) -> tuple[int, str]:
        left = pending.get(token)
        if not left:
            return 504, ""
        response = left.pop(0) if len(left) > 1 else left[0]
        return response["status"], response["body"]

    return fetch


class SliceTask(InputPartition):
    """One query's one time slice."""

    def __init__(self, query: dict, start: dt.datetime, end: dt.datetime):
        super().__init__(None)
        self.query = query
        self.start = start
        self.end = end


class ArchiveTask(InputPartition):
    """One file of recorded runs."""

    def __init__(self, path: str):
        super().__init__(None)
        self.path = path


class SearchReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.queries = json.loads(options.get("queries", "[]"))
        self.archive = json.loads(options["archive"]) if "archive" in options else None
        self.base_url = options.get("base_url", "")
        self.token_env = options.get("token_env", "SEARCH_BEARER_TOKEN")
        self.fetcher = options.get("fetcher")
        self.paging = (int(options.get("attempts", "5")), float(options.get("retry_seconds", "1")), options.get("unanswered", "fail"))
        self.fields = dict(REQUEST_FIELDS)
        for option, name in (("post_fields", "tweet.fields"), ("user_fields", "user.fields")):
            if option in options:
                self.fields[name] = options[option]
        self.wanted: list[tuple[str, str, object]] = []  # (column, comparison, value) that rows must meet

    def _chosen(self, query_id: int, start: dt.datetime, end: dt.datetime) -> bool:
        row = {"query_id": query_id, "slice_start": start, "slice_end": end}
        return all(_COMPARE[how](row[column], value) for column, how, value in self.wanted)

    def partitions(self) -> list[InputPartition]:
        if self.archive is not None:
            return [ArchiveTask(path) for path in self.archive]
        return [
            SliceTask(q, start, end)
            for q in self.queries
            if q.get("start_time") and q.get("end_time")
            for start, end in hour_slices(_parse_time(q["start_time"]), _parse_time(q["end_time"]))
            if self._chosen(q["query_id"], start, end)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple] | Iterator[pa.RecordBatch]:
        return self._replayed(partition.path) if isinstance(partition, ArchiveTask) else self._fetched(partition)

    def _fetched(self, task: SliceTask) -> Iterator[tuple]:
        ask = _load_fetcher(self.fetcher)
        headers = {"Authorization": f"Bearer {os.environ.get(self.token_env, '')}"}
        q, began = task.query, dt.datetime.now(dt.timezone.utc)
        url = lambda token: request_url(self.base_url, q["query"], int(q.get("page_size") or 10), task.start, task.end, token, self.fields)
        cap = None if q.get("max_pages") is None else int(q["max_pages"])
        for page_no, body in follow_cursor(lambda token: ask(url(token), headers), cap, *self.paging):
            yield int(q["query_id"]), None, task.start, task.end, began, page_no, 200, body

    def _replayed(self, path: str) -> Iterator[pa.RecordBatch]:
        """The pages of a file of recorded runs, in batches of a few runs: neither side is ever held whole."""
        import pyarrow.parquet as pq
        from pyarrow.fs import FileSystem

        files, name = FileSystem.from_uri(path)
        with files.open_input_file(name) as file:
            for batch in pq.ParquetFile(file, buffer_size=1 << 20).iter_batches(batch_size=16):
                pages = list(self._pages(batch.to_pylist()))
                yield pa.RecordBatch.from_pylist([dict(zip(_ARROW_SCHEMA.names, page)) for page in pages], schema=_ARROW_SCHEMA)

    def _pages(self, runs: list[dict]) -> Iterator[tuple]:
        for run in runs:
            # Parquet holds the instants without a zone, in UTC.
            start, end, began = (
                dt.datetime.fromisoformat(value.isoformat()).replace(tzinfo=dt.timezone.utc)
                for value in (run["slice_start"], run["slice_end"], min(r["fetched_at"] for r in run["responses"]))
            )
            if self._chosen(run["query_id"], start, end):
                for page_no, body in follow_cursor(replay(run["responses"]), run["max_pages"], *self.paging):
                    yield run["query_id"], run["run_id"], start, end, began, page_no, 200, body


_COMPARE = {"EqualTo": operator.eq, "GreaterThan": operator.gt, "GreaterThanOrEqual": operator.ge, "LessThan": operator.lt, "LessThanOrEqual": operator.le}


class FilteredSearchReader(SearchReader):
    """Fetches only the slices that filters on ``query_id``, ``slice_start`` and ``slice_end`` leave."""

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        for found in filters:
            how = type(found).__name__
            column = getattr(found, "attribute", ())
            if how in _COMPARE and column in (("query_id",), ("slice_start",), ("slice_end",)):
                value = found.value
                if isinstance(value, dt.datetime):
                    value = value.astimezone(dt.timezone.utc)
                self.wanted.append((column[0], how, value))
            else:
                yield found


class SearchDataSource(DataSource):
    """Paged recent-search results as a batch DataFrame."""

    @classmethod
    def name(cls) -> str:
        return "threadlake_search"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> SearchReader:
        filtered = self.options.get("push_filters", "false").lower() == "true"
        return FilteredSearchReader(self.options) if filtered else SearchReader(self.options)


def register(spark) -> None:
    """Make ``spark.read.format("threadlake_search")`` available in this session."""
    spark.dataSource.register(SearchDataSource)


def queries_option(rows) -> str:
    """Serialise tracked-search rows (dicts or Rows) into the ``queries`` option."""
    out = []
    for r in rows:
        r = r.asDict() if hasattr(r, "asDict") else dict(r)
        out.append(
            {
                "query_id": r["query_id"],
                "query": r["query"],
                "start_time": r["start_time"].isoformat() if r.get("start_time") else None,
                "end_time": r["end_time"].isoformat() if r.get("end_time") else None,
                "max_pages": r.get("max_pages"),
                "page_size": r.get("page_size"),
            }
        )
    return json.dumps(out)
