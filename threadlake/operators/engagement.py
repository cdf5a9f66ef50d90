"""The daily engagement report about tracked accounts.

For an account ``A`` and one batch (usually one ``process_date``), every post row ``t`` is
matched to the account's rows in the same conversation. With

- ``k`` = the batch's rows authored by ``A`` with ``t``'s non-null ``conversation_id``,
  repeats included, and
- ``m`` = ``k`` when ``t.author_id`` is non-null and not ``A``, else 0,

the report per creation date has

- ``n_tweets``: distinct non-null post ids,
- ``n_conversation``: distinct non-null conversation ids,
- ``focal_conversation``: the sum of ``m`` (thread participation, counted per pair),
- ``reply_focal``: the sum of ``max(m, 1)`` over rows replying to ``A``.

The measures count *pairs*: a reply in a thread with two account posts adds two. The
``counting="posts"`` variant counts distinct post ids instead.

How it runs. A row-level join of posts to the account's posts would multiply rows and put
the busiest conversation into one task. Instead every measure is computed from summaries:

1. ``k`` per (account, batch, conversation), from the rows that touch an account (a
   filter that reaches the Parquet scan);
2. per (batch, day, conversation), the number of rows with an author - one row per
   conversation and day however hot the conversation is;
3. per (account, batch, day, conversation), the account's own rows and the replies to it.

Then ``sum(m) = sum(k * authored) - sum(k * own)`` and
``sum over replies of max(m, 1) = replies + sum((k - 1) * replies by others)`` over
conversations with ``k >= 1``. The joins involved are between keyed summaries, and the
``k`` side is broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlake.functions.dates import created_date, iso_week_start, weekday
from threadlake.operators.joins import BROADCAST_MAX_ROWS, lookup_join, sized_join
from threadlake.sources.tables import ensure_checkpoint_dir

# Upper bound on tracked accounts handled in one report; they are passed to the scan as a
# literal IN list and attached to every day row.
MAX_ACCOUNTS = 10_000

MEASURES = ("n_tweets", "n_conversation", "focal_conversation", "reply_focal")


def _post_keys(posts: DataFrame, batch_cols: Sequence[str]) -> DataFrame:
    return posts.select(
        *batch_cols,
        "id",
        "author_id",
        "conversation_id",
        "in_reply_to_user_id",
        created_date("created_at").alias("created_date"),
    )


def account_posts(posts: DataFrame, account_id: str) -> DataFrame:
    """Rows authored by the account; string equality, so a null author never matches."""
    return posts.where(F.col("author_id") == F.lit(account_id))


def focal_conversations(
    posts: DataFrame, account_id: str, batch_cols: Sequence[str] = ("process_date",)
) -> DataFrame:
    """The account's rows reduced to the join key of the report, repeats kept."""
    return account_posts(posts, account_id).select(*batch_cols, "author_id", "conversation_id")


def thread_weights(
    posts: DataFrame, account_ids: Sequence[str], batch_cols: Sequence[str] = ("process_date",)
) -> DataFrame:
    """``k``: rows authored by each account per (batch, non-null conversation)."""
    return (
        posts.where(F.col("author_id").isin(list(account_ids)) & F.col("conversation_id").isNotNull())
        .groupBy(F.col("author_id").alias("account_id"), *batch_cols, "conversation_id")
        .agg(F.count(F.lit(1)).alias("k"))
    )


def engagement_pairs(
    posts: DataFrame, account_id: str, batch_cols: Sequence[str] = ("process_date",)
) -> DataFrame:
    """Every post row joined to the account's rows of its conversation and batch.

    One output row per pair (repeats of either side multiply); a row without a pair
    appears once with ``conversation_flag`` 0. The join is many-to-one against ``k`` and
    each row is then repeated ``k`` times, so the shuffle carries no pairs.
    """
    batch_cols = list(batch_cols)
    rows = _post_keys(posts, batch_cols)
    k = thread_weights(posts, [account_id], batch_cols).drop("account_id")
    joined = lookup_join(rows, k, batch_cols + ["conversation_id"], "left")
    m = F.when(
        F.col("author_id").isNotNull() & (F.col("author_id") != F.lit(account_id)),
        F.coalesce(F.col("k"), F.lit(0)),
    ).otherwise(F.lit(0))
    return (
        joined.withColumn("m", m)
        .withColumn("conversation_flag", (F.col("m") > 0).cast("int"))
        .withColumn("reply_flag", F.col("in_reply_to_user_id").eqNullSafe(F.lit(account_id)).cast("int"))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.greatest(F.col("m"), F.lit(1)).cast("int"))))
        .select(
            *batch_cols,
            "id",
            "author_id",
            "conversation_id",
            "in_reply_to_user_id",
            "created_date",
            "conversation_flag",
            "reply_flag",
        )
    )


def _union_sum(frames: Sequence[DataFrame], keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Combine per-key partial measures by summing; null keys group together."""
    aligned = []
    for frame in frames:
        cols = [F.col(k) for k in keys]
        for name in measures:
            cols.append(
                (F.col(name) if name in frame.columns else F.lit(0)).cast("bigint").alias(name)
            )
        aligned.append(frame.select(*cols))
    combined = aligned[0]
    for frame in aligned[1:]:
        combined = combined.unionByName(frame)
    return combined.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])


def _day_totals(rows: DataFrame, day_keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Account-independent per-day counts, and rows with an author per (day, conversation)."""
    ids = rows.groupBy(*day_keys).agg(F.count_distinct("id").alias("n_tweets"))
    per_conv = rows.groupBy(*day_keys, "conversation_id").agg(
        F.count("author_id").alias("n_authored")
    )
    convs = per_conv.groupBy(*day_keys).agg(F.count("conversation_id").alias("n_conversation"))
    totals = _union_sum([ids, convs], day_keys, ["n_tweets", "n_conversation"])
    return totals, per_conv


def _account_measures(
    rows: DataFrame,
    per_conv: DataFrame,
    account_ids: Sequence[str],
    batch_cols: Sequence[str],
    counting: str,
) -> DataFrame:
    """focal_conversation and reply_focal per (account, batch, day)."""
    batch_cols = list(batch_cols)
    day_keys = batch_cols + ["created_date"]
    acc_keys = ["account_id"] + day_keys
    ids = list(account_ids)
    touching = rows.where(F.col("author_id").isin(ids) | F.col("in_reply_to_user_id").isin(ids))
    touching = touching.withColumn(
        "account_id", F.explode(F.array_distinct(F.array("author_id", "in_reply_to_user_id")))
    ).where(F.col("account_id").isin(ids))
    by_other = F.col("author_id").isNotNull() & (F.col("author_id") != F.col("account_id"))
    is_reply = F.col("in_reply_to_user_id") == F.col("account_id")

    # k is small (the accounts' threads) but needed by a size check and by the joins:
    # written once to the checkpoint folder, the scan for the accounts' rows runs once.
    ensure_checkpoint_dir(rows.sparkSession)
    k = (
        touching.where((F.col("author_id") == F.col("account_id")) & F.col("conversation_id").isNotNull())
        .groupBy("account_id", *batch_cols, "conversation_id")
        .agg(F.count(F.lit(1)).alias("k"))
        .checkpoint()
    )

    if counting == "posts":
        in_thread = lookup_join(
            rows.where(F.col("conversation_id").isNotNull()),
            k.drop("k"),
            batch_cols + ["conversation_id"],
            "inner",
        )
        participation = (
            in_thread.where(by_other)
            .groupBy(*acc_keys)
            .agg(F.count_distinct("id").alias("focal_conversation"))
        )
        replies = (
            touching.where(is_reply).groupBy(*acc_keys).agg(F.count_distinct("id").alias("reply_focal"))
        )
        return _union_sum([participation, replies], acc_keys, ["focal_conversation", "reply_focal"])

    if counting != "pairs":
        raise ValueError(f"counting must be 'pairs' or 'posts', not {counting!r}")

    # One size check of k serves both joins below.
    k_rows = k.limit(BROADCAST_MAX_ROWS + 1).count()
    own = touching.groupBy(*acc_keys, "conversation_id").agg(
        F.sum((F.col("author_id") == F.col("account_id")).cast("long")).alias("own"),
        F.sum(is_reply.cast("long")).alias("replies"),
        F.sum((is_reply & by_other).cast("long")).alias("replies_by_others"),
    )
    # sum(k * authored) over the account's threads, per day.
    weighted = (
        sized_join(
            per_conv.where(F.col("conversation_id").isNotNull()),
            k,
            batch_cols + ["conversation_id"],
            "inner",
            k_rows,
        )
        .groupBy(*acc_keys)
        .agg(F.sum(F.col("k") * F.col("n_authored")).alias("focal_conversation"))
    )
    # minus sum(k * own), and the reply measure, from the account's own summary.
    own_k = sized_join(own, k, ["account_id"] + batch_cols + ["conversation_id"], "left", k_rows)
    kk = F.coalesce(F.col("k"), F.lit(0))
    corrections = own_k.groupBy(*acc_keys).agg(
        (-F.sum(kk * F.col("own"))).alias("focal_conversation"),
        F.sum(
            F.col("replies") + F.when(kk >= 1, (kk - 1) * F.col("replies_by_others")).otherwise(F.lit(0))
        ).alias("reply_focal"),
    )
    return _union_sum([weighted, corrections], acc_keys, ["focal_conversation", "reply_focal"])


def engagement_report(
    posts: DataFrame,
    accounts: Sequence[tuple[str | None, str]],
    batch_cols: Sequence[str] = ("process_date",),
    counting: str = "pairs",
) -> DataFrame:
    """The engagement report for several accounts at once.

    ``accounts`` is a list of ``(label, account_id)`` pairs. Every account gets a row for
    each (batch, creation date) that has posts, with zero account measures where it had
    no part. Columns: ``label, account_id, *batch_cols, created_date, n_tweets,
    n_conversation, focal_conversation, reply_focal, weekday``.
    """
    batch_cols = list(batch_cols)
    pairs = sorted({(label, acc) for label, acc in accounts if acc is not None}, key=lambda p: (p[1], p[0] or ""))
    if len(pairs) > MAX_ACCOUNTS:
        raise ValueError(f"at most {MAX_ACCOUNTS} accounts per report, got {len(pairs)}")
    account_ids = sorted({acc for _, acc in pairs})
    day_keys = batch_cols + ["created_date"]
    rows = _post_keys(posts, batch_cols)
    totals, per_conv = _day_totals(rows, day_keys)
    account_part = _account_measures(rows, per_conv, account_ids, batch_cols, counting)

    account_type = "array<struct<label:string,account_id:string>>"
    labelled = F.array(
        *[F.struct(F.lit(label).cast("string").alias("label"), F.lit(acc).alias("account_id")) for label, acc in pairs]
    ).cast(account_type)
    base = totals.withColumn("_acc", F.explode(labelled)).select(
        "_acc.label", "_acc.account_id", *day_keys, "n_tweets", "n_conversation"
    )
    # Attach labels to the account measures (an account may carry several labels) with a
    # broadcast of the account list, whose size is bounded by MAX_ACCOUNTS.
    label_table = posts.sparkSession.createDataFrame(pairs, "label string, account_id string")
    by_label = account_part.join(F.broadcast(label_table), "account_id").select(
        "label", "account_id", *day_keys, "focal_conversation", "reply_focal"
    )
    keys = ["label", "account_id"] + day_keys
    report = _union_sum([base, by_label], keys, list(MEASURES))
    return report.select(*keys, *MEASURES, weekday("created_date").alias("weekday"))


def daily_engagement(
    posts: DataFrame,
    account_id: str,
    batch_cols: Sequence[str] = ("process_date",),
    counting: str = "pairs",
) -> DataFrame:
    """The engagement report about one account, per batch and creation date."""
    report = engagement_report(posts, [(None, account_id)], batch_cols, counting)
    return report.select(*batch_cols, "created_date", *MEASURES, "weekday")


def latest_versions(posts: DataFrame, tie_break: Sequence[Column] | None = None) -> DataFrame:
    """One row per non-null id: a row of its greatest ``process_date``.

    Ties are broken by the smallest ``(created_at, author_id, conversation_id,
    in_reply_to_user_id)`` with nulls first, then by ``tie_break`` columns (ascending,
    nulls first). This is an aggregation of ``min(struct(...))`` by id, so it combines
    map-side and never sorts a group.
    """
    order = [
        (-F.unix_date(F.col("process_date"))).alias("_neg_day"),
        F.col("created_at").alias("_k1"),
        F.col("author_id").alias("_k2"),
        F.col("conversation_id").alias("_k3"),
        F.col("in_reply_to_user_id").alias("_k4"),
    ]
    for i, col in enumerate(tie_break or []):
        order.append(col.alias(f"_t{i}"))
    payload = [F.col(c) for c in posts.columns]
    best = (
        posts.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(F.struct(*order, F.struct(*payload).alias("_row"))).alias("_best"))
    )
    return best.select("_best._row.*")


def engagement_rollup(posts: DataFrame, account_id: str) -> DataFrame:
    """Engagement per day, per ISO week and overall, all rows forming one batch.

    Distinct counts are recomputed at each level; the account measures are sums and add
    up from the day level. The 'all' level includes rows without a creation date. The
    day level is the daily report itself; no row is expanded into several copies.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    daily = daily_engagement(posts, account_id, batch_cols=()).checkpoint()
    days = daily.where(F.col("created_date").isNotNull()).select(
        F.lit("day").alias("level"), F.col("created_date").alias("period_start"), *MEASURES
    )
    week = iso_week_start("created_date")
    week_sums = (
        daily.where(F.col("created_date").isNotNull())
        .groupBy(F.lit("week").alias("level"), week.alias("period_start"))
        .agg(F.sum("focal_conversation").alias("focal_conversation"), F.sum("reply_focal").alias("reply_focal"))
    )
    all_sums = daily.groupBy(F.lit("all").alias("level"), F.lit(None).cast("date").alias("period_start")).agg(
        F.sum("focal_conversation").alias("focal_conversation"), F.sum("reply_focal").alias("reply_focal")
    )
    dated = posts.select(created_date("created_at").alias("created_date"), "id", "conversation_id")

    def distinct_counts(col: str, name: str) -> list[DataFrame]:
        # The weeks in which each value occurs, found once, give both levels.
        seen = dated.where(F.col(col).isNotNull()).select(week.alias("period_start"), col).distinct().checkpoint()
        weekly = seen.where(F.col("period_start").isNotNull()).groupBy(F.lit("week").alias("level"), "period_start")
        overall = seen.groupBy(F.lit("all").alias("level"), F.lit(None).cast("date").alias("period_start"))
        return [weekly.agg(F.count(F.lit(1)).alias(name)), overall.agg(F.count_distinct(col).alias(name))]

    parts = [days, week_sums, all_sums, *distinct_counts("id", "n_tweets"), *distinct_counts("conversation_id", "n_conversation")]
    keys = ["level", "period_start"]
    return _union_sum(parts, keys, list(MEASURES)).select(*keys, *MEASURES)
