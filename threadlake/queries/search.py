"""Named queries over the tracked searches and the recorded cursor responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.functions.dates import utc_date
from threadlake.operators import search
from threadlake.plans import fetch
from threadlake.plans.batch import batch_dates
from threadlake.plans.chain import Chain, tracked_data_sets
from threadlake.sinks.lake import land_runs, read_landed
from threadlake.sources.tables import RESPONSE_BODIES, SEARCH_QUERIES, SEARCH_RESPONSES, read_table, scratch_dir


def _queries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SEARCH_QUERIES)


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SEARCH_RESPONSES)


def time_slices(spark: SparkSession, root: str) -> DataFrame:
    """One-hour half-open slices of every tracked search's window."""
    return search.time_slices(_queries(spark, root))


def search_requests(spark: SparkSession, root: str) -> DataFrame:
    """The encoded recent-search request of every query slice."""
    return search.search_requests(_queries(spark, root))


def missing_slices(spark: SparkSession, root: str) -> DataFrame:
    """Slices no successful paging run has covered."""
    return search.missing_slices(_queries(spark, root), _responses(spark, root))


def slice_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Planned, covered and missing one-hour slices per tracked search and UTC day."""
    return search.slice_coverage(_queries(spark, root), _responses(spark, root))


def fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Daily fetch health per query."""
    return search.fetch_health(_responses(spark, root))


def cursor_walk(spark: SparkSession, root: str) -> DataFrame:
    """Pages of each paging run's capped cursor walk, with the stop reason."""
    return search.cursor_walk(_responses(spark, root), _queries(spark, root))


def _replayed(spark: SparkSession, root: str) -> DataFrame:
    """Pages of every tracked search as its paging runs fetched them, from the recorded responses."""
    runs = fetch.record_runs(_responses(spark, root), read_table(spark, root, RESPONSE_BODIES), _queries(spark, root))
    return fetch.replay_pages(spark, runs)


def search_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Every tracked search fetched along its cursors and landed as Bronze files, one per paging run, read back.

    The recorded responses stand in for the search service.
    """
    lake = scratch_dir(spark, "bronze")
    land_runs(fetch.bronze_lines(_replayed(spark, root), _queries(spark, root)), lake, staging_root=scratch_dir(spark, "staging"))
    return read_landed(spark, lake)


def search_to_report(spark: SparkSession, root: str) -> DataFrame:
    """The report rows of every tracked account and run date, from searches through Bronze, Silver and Gold."""
    searches = _queries(spark, root).select("query_id", "label", "account_id")
    pages = _replayed(spark, root).join(F.broadcast(searches), "query_id").select(
        "label", "account_id", utc_date("started_at").alias("extract_date"), "body"
    )
    days = batch_dates(_responses(spark, root).groupBy("run_id").agg(utc_date(F.min("fetched_at")).alias("day")), "day")
    return Chain(pages, tracked_data_sets(_queries(spark, root)), scratch_dir(spark, "lake")).run(days)


_SLICES = """
(SELECT query_id, greatest(h, start_time) AS slice_start, least(h + INTERVAL 1 HOUR, end_time) AS slice_end
 FROM (SELECT query_id, start_time, end_time,
              unnest(range(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS h
       FROM search_queries WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND start_time < end_time))"""

TIME_SLICES_SQL = f"SELECT query_id, slice_start, slice_end FROM {_SLICES}"

SEARCH_REQUESTS_SQL = f"""
WITH s AS {_SLICES}
SELECT s.query_id, s.slice_start,
       'query=' || replace(replace(replace(url_encode(q.query), '+', '%20'), '*', '%2A'), '%7E', '~')
       || '&max_results=' || q.page_size
       || '&{search.REQUEST_FIELDS}'
       || '&start_time=' || strftime(s.slice_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')
       || '&end_time=' || strftime(s.slice_end AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS request
FROM s JOIN search_queries q USING (query_id)
"""

MISSING_SLICES_SQL = f"""
SELECT s.query_id, s.slice_start, s.slice_end FROM {_SLICES} s
WHERE NOT EXISTS (SELECT 1 FROM search_responses r WHERE r.query_id = s.query_id
                  AND r.slice_start = s.slice_start AND r.request_token IS NULL AND r.status = 200)
"""

FETCH_HEALTH_SQL = """
WITH r AS (SELECT query_id, run_id, request_token, min(fetched_at) AS f, count(*) AS n,
                  count(*) FILTER (WHERE status <> 200) AS failed, bool_or(status = 200) AS ok
           FROM search_responses GROUP BY 1, 2, 3)
SELECT query_id, CAST(f AT TIME ZONE 'UTC' AS DATE) AS fetch_date,
       CAST(count(*) AS BIGINT) AS n_requests, CAST(sum(n) AS BIGINT) AS n_responses,
       CAST(sum(failed) AS BIGINT) AS n_failed, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS n_retried,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS n_unanswered
FROM r GROUP BY 1, 2
"""

CURSOR_WALK_SQL = """
WITH RECURSIVE ans AS (
  SELECT run_id, request_token, response_id, result_count, next_token FROM search_responses WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY run_id, request_token ORDER BY fetched_at DESC, response_id) = 1),
caps AS (SELECT DISTINCT r.run_id, q.max_pages FROM search_responses r LEFT JOIN search_queries q USING (query_id)),
walk AS (
  SELECT a.run_id, 1 AS page_no, a.request_token, a.response_id, a.result_count, a.next_token,
         CAST([] AS VARCHAR[]) AS visited
  FROM ans a WHERE a.request_token IS NULL
  UNION ALL
  SELECT w.run_id, w.page_no + 1, a.request_token, a.response_id, a.result_count, a.next_token,
         list_append(w.visited, w.next_token)
  FROM walk w JOIN caps c ON c.run_id = w.run_id
  JOIN ans a ON a.run_id = w.run_id AND a.request_token = w.next_token
  WHERE w.next_token <> '' AND (c.max_pages IS NULL OR w.page_no < c.max_pages)
    AND NOT list_contains(w.visited, w.next_token))
SELECT w.run_id, CAST(w.page_no AS INTEGER) AS page_no, w.request_token, w.response_id,
       CAST(w.result_count AS INTEGER) AS result_count,
       CASE WHEN w.next_token IS NULL OR w.next_token = '' THEN 'end'
            WHEN c.max_pages IS NOT NULL AND w.page_no >= c.max_pages THEN 'cap'
            WHEN list_contains(w.visited, w.next_token) THEN 'repeat'
            WHEN NOT EXISTS (SELECT 1 FROM ans a WHERE a.run_id = w.run_id AND a.request_token = w.next_token)
              THEN 'unanswered' END AS stop_reason
FROM walk w JOIN caps c ON c.run_id = w.run_id
"""

SLICE_COVERAGE_DAILY_SQL = f"""
WITH s AS {_SLICES},
c AS (SELECT DISTINCT query_id, slice_start FROM search_responses WHERE request_token IS NULL AND status = 200)
SELECT s.query_id, CAST(s.slice_start AT TIME ZONE 'UTC' AS DATE) AS slice_date,
       CAST(count(*) AS BIGINT) AS n_slices, CAST(count(c.query_id) AS BIGINT) AS n_covered,
       CAST(count(*) - count(c.query_id) AS BIGINT) AS n_missing
FROM s LEFT JOIN c ON c.query_id = s.query_id AND c.slice_start = s.slice_start
GROUP BY 1, 2
"""
