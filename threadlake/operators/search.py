"""Search planning and fetch bookkeeping: time slices, encoded requests, coverage,
fetch health and the reconstruction of cursor walks from recorded responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlake.functions.dates import utc_date, utc_iso_seconds
from threadlake.functions.urls import percent_encode
from threadlake.operators.joins import lookup_join
from threadlake.sources.tables import ensure_checkpoint_dir

HOUR_MICROS = 3_600_000_000

# Post fields, author expansion and user fields requested with every search, as the
# recent-search endpoint expects them.
REQUEST_FIELDS = (
    "expansions=author_id"
    "&tweet.fields=conversation_id,created_at,id,in_reply_to_user_id,public_metrics,text"
    "&user.fields=id,name,username"
)

# Why a cursor walk stopped, in the order the conditions are checked.
END, CAP, REPEAT, UNANSWERED = "end", "cap", "repeat", "unanswered"


def time_slices(queries: DataFrame) -> DataFrame:
    """Cut each query's half-open window [start_time, end_time) at every whole UTC hour."""
    start = F.unix_micros("start_time")
    end = F.unix_micros("end_time")
    first_hour = start - F.pmod(start, F.lit(HOUR_MICROS))
    bounded = queries.where(
        F.col("start_time").isNotNull() & F.col("end_time").isNotNull() & (F.col("start_time") < F.col("end_time"))
    )
    hours = bounded.select(
        "query_id",
        start.alias("_s"),
        end.alias("_e"),
        F.explode(F.sequence(first_hour, end - 1, F.lit(HOUR_MICROS))).alias("_h"),
    )
    return hours.select(
        "query_id",
        F.timestamp_micros(F.greatest(F.col("_h"), F.col("_s"))).alias("slice_start"),
        F.timestamp_micros(F.least(F.col("_h") + HOUR_MICROS, F.col("_e"))).alias("slice_end"),
    )


def search_request(query: Column, page_size: Column, slice_start: Column, slice_end: Column) -> Column:
    """The query string of one recent-search request; the query text is percent-encoded."""
    return F.concat(
        F.lit("query="),
        percent_encode(query),
        F.lit("&max_results="),
        page_size.cast("string"),
        F.lit("&" + REQUEST_FIELDS),
        F.lit("&start_time="),
        utc_iso_seconds(slice_start),
        F.lit("&end_time="),
        utc_iso_seconds(slice_end),
    )


def search_requests(queries: DataFrame) -> DataFrame:
    """The encoded request of every query time slice."""
    slices = time_slices(queries)
    settings = queries.select("query_id", "query", "page_size")
    return slices.join(settings, "query_id").select(
        "query_id",
        "slice_start",
        search_request(F.col("query"), F.col("page_size"), F.col("slice_start"), F.col("slice_end")).alias(
            "request"
        ),
    )


def missing_slices(queries: DataFrame, responses: DataFrame) -> DataFrame:
    """Slices that no successful first request has covered."""
    covered = (
        responses.where(F.col("request_token").isNull() & (F.col("status") == 200))
        .select("query_id", "slice_start")
        .distinct()
    )
    return time_slices(queries).join(covered, ["query_id", "slice_start"], "left_anti")


def requests(responses: DataFrame) -> DataFrame:
    """One row per request (run, token; a null token is one value) with its responses summarised."""
    return responses.groupBy("query_id", "run_id", "request_token").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.count(F.lit(1)).alias("n_responses"),
        F.sum((F.col("status") != 200).cast("long")).alias("n_failed"),
        F.max((F.col("status") == 200).cast("int")).alias("answered"),
    )


def fetch_health(responses: DataFrame) -> DataFrame:
    """Requests, failures, retries and unanswered requests per query and UTC fetch date."""
    return (
        requests(responses)
        .groupBy("query_id", utc_date("first_fetched_at").alias("fetch_date"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.sum("n_responses").alias("n_responses"),
            F.sum("n_failed").alias("n_failed"),
            F.sum((F.col("n_responses") > 1).cast("long")).alias("n_retried"),
            F.sum((F.col("answered") == 0).cast("long")).alias("n_unanswered"),
        )
    )


def answers(responses: DataFrame) -> DataFrame:
    """The answer of each request: its status-200 response fetched last (ties: smallest id)."""
    best = (
        responses.where(F.col("status") == 200)
        .groupBy("run_id", "request_token")
        .agg(
            F.max(
                F.struct(
                    F.col("fetched_at"),
                    (-F.col("response_id")).alias("_neg_id"),
                    F.col("response_id"),
                    F.col("result_count"),
                    F.col("next_token"),
                )
            ).alias("_a")
        )
    )
    return best.select("run_id", "request_token", "_a.response_id", "_a.result_count", "_a.next_token")


def cursor_walk(responses: DataFrame, queries: DataFrame) -> DataFrame:
    """The pages each paging run's capped cursor walk fetches, and why it stopped.

    All runs are followed at once by pointer doubling: each round knows the first pages of
    every walk, and a jump from any page as far ahead as pages are known, so a round doubles
    them. A walk of n pages takes about log2(n) rounds.
    """
    ensure_checkpoint_dir(responses.sparkSession)
    answered = answers(responses)
    follow = answered.where(F.col("request_token") != "").select(
        "run_id", F.col("request_token").alias("next_token"), F.col("response_id").alias("next_id")
    )
    pages = answered.join(follow, ["run_id", "next_token"], "left").checkpoint()

    jumps = pages.where(F.col("next_id").isNotNull()).select("response_id", "next_id")
    placed = pages.where(F.col("request_token").isNull()).select("response_id", F.lit(1).cast("long").alias("page_no"))
    reach = 1
    while True:
        # A page that a walk comes back to keeps its first number.
        ahead = placed.join(jumps, "response_id").groupBy(F.col("next_id").alias("response_id")).agg(
            (F.min("page_no") + reach).alias("page_no")
        )
        fresh = ahead.join(placed, "response_id", "left_anti").checkpoint()
        if fresh.isEmpty():
            break
        placed = placed.unionByName(fresh)
        further = jumps.select(F.col("response_id").alias("next_id"), F.col("next_id").alias("far_id"))
        jumps = jumps.join(further, "next_id").select("response_id", F.col("far_id").alias("next_id")).checkpoint()
        reach *= 2

    caps = (
        responses.select("run_id", "query_id")
        .distinct()
        .join(queries.select("query_id", "max_pages"), "query_id", "left")
        .drop("query_id")
    )
    following = placed.select(F.col("response_id").alias("next_id"), F.col("page_no").alias("next_no"))
    walked = lookup_join(pages.join(placed, "response_id").join(following, "next_id", "left"), caps, ["run_id"], "left")
    reason = (
        F.when(F.col("next_token").isNull() | (F.col("next_token") == ""), END)
        .when(F.col("page_no") >= F.col("max_pages"), CAP)
        .when(F.col("next_no") <= F.col("page_no"), REPEAT)
        .when(F.col("next_id").isNull(), UNANSWERED)
    )
    within_cap = F.col("max_pages").isNull() | (F.col("page_no") <= F.greatest("max_pages", F.lit(1)))
    return walked.where(within_cap).select(
        "run_id",
        F.col("page_no").cast("int").alias("page_no"),
        "request_token",
        "response_id",
        F.col("result_count").cast("int").alias("result_count"),
        reason.alias("stop_reason"),
    )


def slice_coverage(queries: DataFrame, responses: DataFrame) -> DataFrame:
    """Per tracked search and UTC day: planned slices, slices covered by a successful first
    request, and slices still to fetch."""
    covered = (
        responses.where(F.col("request_token").isNull() & (F.col("status") == 200))
        .select("query_id", "slice_start", F.lit(1).alias("_covered"))
        .distinct()
    )
    return (
        time_slices(queries)
        .join(covered, ["query_id", "slice_start"], "left")
        .groupBy("query_id", utc_date("slice_start").alias("slice_date"))
        .agg(
            F.count(F.lit(1)).alias("n_slices"),
            F.count("_covered").alias("n_covered"),
        )
        .withColumn("n_missing", F.col("n_slices") - F.col("n_covered"))
    )
