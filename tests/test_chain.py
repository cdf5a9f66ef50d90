"""The chain from recorded searches to the report, broken off and started again, and the report table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.fake_search import _page
from threadlake.operators.engagement import daily_engagement
from threadlake.plans.chain import  DataSet
from threadlake.plans.fetch import record_runs, replay_pages
from threadlake.queries import search
from threadlake.sinks.report_table import append_loads, create_report_table, read_report_table
from threadlake.sources.search import page_schema
from threadlake.sources.tables import read_table

UTC = dt.timezone.utc


def test_landed_pages_are_those_of_the_cursor_walk(spark, small_root):
    bodies = read_table(spark, small_root, "response_bodies")
    walked = search.cursor_walk(spark, small_root).join(bodies, "response_id").select("run_id", "page_no", "body")
    landed = search.search_to_bronze(spark, small_root).select(
        F.regexp_extract("file_name", r"_r([0-9]+)\.json", 1).cast("long").alias("run_id"), "line_no", "body"
    )
    assert sorted(landed.collect()) == sorted(walked.collect()) != []


def test_recorded_failures(spark):
    """Made-up responses: a busy service that answers at last, and a second page that never comes."""
    at = dt.datetime(2024, 3, 1, 12, tzinfo=UTC)
    rows = [(1, 1, None, 429, "{}"), (2, 1, None, 200, _page(1, "t")), (3, 1, "t", 503, "<html>"), (4, 2, None, 200, _page(2, None))]
    responses = spark.createDataFrame(
        [(i, run, 7, at, at + dt.timedelta(hours=1), token, status, at + dt.timedelta(seconds=i)) for i, run, token, status, _ in rows],
        "response_id long, run_id long, query_id long, slice_start timestamp, slice_end timestamp, request_token string, status int, fetched_at timestamp",
    )
    bodies = spark.createDataFrame([(r[0], r[4]) for r in rows], "response_id long, body string")
    queries = spark.createDataFrame([(7, None)], "query_id long, max_pages int")
    runs = record_runs(responses, bodies, queries)
    pages = replay_pages(spark, runs).collect()
    assert sorted((p["run_id"], p["page_no"]) for p in pages) == [(1, 1), (2, 1)]
    assert {p["started_at"] for p in pages if p["run_id"] == 1} == {(at + dt.timedelta(seconds=1)).astimezone().replace(tzinfo=None)}
    with pytest.raises(Exception, match="status 503"):
        replay_pages(spark, runs, unanswered="fail").collect()
    with pytest.raises(Exception, match="status 429"):
        replay_pages(spark, runs, unanswered="fail", attempts=1).collect()


def test_fewer_fields():
    schema = page_schema("id,text", "id")
    assert schema["data"].dataType.elementType.names == ["id", "text"]
    assert schema["includes"].dataType["users"].dataType.elementType.names == ["id"]


@pytest.fixture
def chain(spark):
    lines = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "bronze_lines")
    account = F.when(F.col("file_name").startswith("harborline"), "30718822").otherwise("4417093")
    label = F.when(F.col("file_name").startswith("harborline"), "harborline")
    pages = lines.select(account.alias("account_id"), label.alias("label"), "extract_date", "body")
    root = tempfile.mkdtemp(prefix="chain-")
    days = [r[0] for r in pages.select("extract_date").distinct().orderBy("extract_date").limit(4).collect()]
    return pages, [DataSet("harborline", "30718822"), DataSet(None, "4417093")], root, days


def test_report_table_takes_a_load_whole_or_not_at_all(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="report-"), "report")
    rows = spark.range(100).select(F.col("id").alias("n"), F.lit("a").alias("label"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        append_loads(rows, table)
    create_report_table(rows, table)
    failing = rows.repartition(5).select("label", F.when(F.col("n") == 99, F.raise_error(F.lit("bad row")).cast("long")).otherwise(F.col("n")).alias("n"))
    with pytest.raises(Exception, match="bad row"):
        append_loads(failing, table)
    assert read_report_table(spark, table).count() == 100
    append_loads(rows.select("label", "n"), table)
    append_loads(rows, table)
    assert read_report_table(spark, table).groupBy("label").agg(F.count("*"), F.sum("n")).collect() == [("a", 300, 3 * 4950)]
