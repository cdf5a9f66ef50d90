"""Fetch tracked searches and land the response pages as Bronze files."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.functions.dates import utc_date, utc_iso_seconds
from threadlake.sinks.lake import land_runs
from threadlake.sources import search
from threadlake.sources.tables import scratch_dir


def fetch_pages(
    spark: SparkSession,
    queries: DataFrame,
    base_url: str,
    token_env: str = "SEARCH_BEARER_TOKEN",
    fetcher: str | None = None,
    post_fields: str | None = None,
    user_fields: str | None = None,
) -> DataFrame:
    """Response pages of every tracked search, one input partition per query time slice.

    With ``spark.sql.python.filterPushdown.enabled`` on, filters on ``slice_start``,
    ``slice_end`` and ``query_id`` choose the slices that are fetched. ``post_fields`` and ``user_fields`` are
    comma-separated lists of the fields to request.

    The tracked-search table is configuration; it is brought to the Spark driver to plan the
    slices (bounded by a size check).
    """
    rows = queries.limit(100_001).collect()
    if len(rows) > 100_000:
        raise ValueError("too many tracked searches to plan in one read")
    search.register(spark)
    reader = (
        spark.read.format(search.SearchDataSource.name())
        .option("queries", search.queries_option(rows))
        .option("base_url", base_url)
        .option("token_env", token_env)
    )
    optional = {"fetcher": fetcher, "post_fields": post_fields, "user_fields": user_fields}
    return reader.options(**{name: value for name, value in optional.items() if value}, push_filters=_pushes_filters(spark)).load()


def _pushes_filters(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.python.filterPushdown.enabled", "false")


def record_runs(responses: DataFrame, bodies: DataFrame, queries: DataFrame) -> DataFrame:
    """Recorded responses as one row per paging run, with its search, slice, page cap and all its responses.

    ``responses`` and ``bodies`` meet on ``response_id``. A run asks for one slice and has a
    page or a few, so a row stays small.
    """
    return (
        responses.join(bodies, "response_id")
        .groupBy("run_id", "query_id", "slice_start", "slice_end")
        .agg(F.collect_list(F.struct("response_id", "request_token", "status", "fetched_at", "body")).alias("responses"))
        .join(F.broadcast(queries.select("query_id", "max_pages")), "query_id", "left")
    )


def replay_pages(spark: SparkSession, runs: DataFrame, unanswered: str = "stop", attempts: int = 1_000) -> DataFrame:
    """The pages that paging runs fetch when their recorded responses answer them; columns as of ``fetch_pages``.

    ``runs`` comes from ``record_runs``. It is written to shared storage, where the tasks of the search source read
    it. Failures recorded before an answer are retried without waiting.
    """
    archive = scratch_dir(spark, "recorded-runs")
    runs.write.parquet(archive)
    search.register(spark)
    files = json.dumps(spark.read.parquet(archive).inputFiles())
    options = {"archive": files, "unanswered": unanswered, "attempts": attempts, "retry_seconds": 0, "push_filters": _pushes_filters(spark)}
    return spark.read.format(search.SearchDataSource.name()).options(**options).load()


def bronze_lines(pages: DataFrame, queries: DataFrame) -> DataFrame:
    """Pages of paging runs as lines of Bronze files: extract_date, file_name, line_no, body.

    A run's date is the UTC day on which it began. Its file is named ``<label>_<yyyymmdd>_r<run>.json``.
    """
    labels = queries.select("query_id", F.coalesce("label", F.concat(F.lit("q"), F.col("query_id"))).alias("_label"))
    day = utc_date("started_at")
    return pages.join(F.broadcast(labels), "query_id").select(
        day.alias("extract_date"),
        F.concat("_label", F.lit("_"), F.date_format(day, "yyyyMMdd"), F.lit("_r"), F.col("run_id"), F.lit(".json")).alias("file_name"),
        F.col("page_no").alias("line_no"),
        "body",
    )


def search_to_bronze(
    spark: SparkSession,
    queries: DataFrame,
    base_url: str,
    bronze_root: str,
    staging_root: str,
    run_date: dt.date,
    token_env: str = "SEARCH_BEARER_TOKEN",
    fetcher: str | None = None,
) -> list[str]:
    """Fetch every tracked search and land one Bronze file per query slice under ``run_date``.

    Files are named ``<label>_<yyyymmdd>_q<query>_<UTC yyyyMMddHHmm of slice>.json``; pages are written
    in fetch order, one per line. Returns the landed paths.
    """
    labels = queries.select("query_id", F.coalesce("label", F.concat(F.lit("q"), F.col("query_id"))).alias("_label"))
    pages = fetch_pages(spark, queries, base_url, token_env, fetcher).join(F.broadcast(labels), "query_id")
    stamp = run_date.strftime("%Y%m%d")
    lines = pages.select(
        F.lit(run_date).alias("extract_date"),
        F.concat(
            F.col("_label"), F.lit(f"_{stamp}_q"), F.col("query_id").cast("string"), F.lit("_"),
            F.substring(F.regexp_replace(utc_iso_seconds("slice_start"), "[-:TZ]", ""), 1, 12), F.lit(".json"),
        ).alias("file_name"),
        F.col("page_no").alias("line_no"),
        "body",
    )
    return land_runs(lines, bronze_root, staging_root)
