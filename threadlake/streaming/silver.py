"""Structured Streaming jobs over arriving Silver post batches.

The source is a folder of Parquet files of Silver rows, read with ``maxFilesPerTrigger``
so that batches are picked up in arrival order. Every job keeps its progress (and any
operator state) in a checkpoint folder: stopping and restarting with the same folder
resumes without losing or repeating input.

- ``first_arrivals``: each post id once, at its first arrival.
- ``maintain_engagement``: the daily engagement report kept current per batch date.
- ``thread_alerts``: a conversation's batch in which its distinct replies reach a threshold.
- ``hourly_counts``: posts per creation hour, each hour closed after a lateness allowance;
  ``read_hours`` adds the hours that are still open.
- ``late_posts``: the rows that came too late for their hour.

Files arrive in ``process_date`` order. How many of them one trigger takes, and whether a
batch date comes in one file or several, does not change any result.

The seen-id state of ``first_arrivals`` and ``thread_alerts`` grows with the number of
distinct posts. On large streams run them with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass`` set to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``), which keeps
state on executor disks and in the checkpoint instead of in the JVM heap.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from threadlake.functions.dates import created_timestamp, hour_start, utc_date
from threadlake.operators.engagement import daily_engagement
from threadlake.sinks.lake import existing_paths, write_partitions


def silver_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """Silver rows arriving as Parquet files under ``path``, in file arrival order."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def _write_first_seen(
    stream: DataFrame, keys: list[str], output: str, checkpoint: str, shape: Callable[[DataFrame], DataFrame]
) -> StreamingQuery:
    """Write, per trigger, ``shape`` of the keys that no earlier trigger held.

    The state holds for each key the times of the first and the latest trigger that had it;
    they are equal only in the first one. ``first_process_date`` is the smallest in that
    trigger. A trigger repeated after a failure has the same time and rewrites its own folder.
    """
    seen = (
        stream.withColumn("_trigger", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min("process_date").alias("first_process_date"),
            (F.min("_trigger") == F.max("_trigger")).alias("_first"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = shape(batch.where("_first").drop("_first"))
        fresh.write.mode("overwrite").parquet(os.path.join(output, f"trigger={batch_id}"))

    return (
        seen.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _read_triggers(spark: SparkSession, output: str, schema: str) -> DataFrame:
    paths = existing_paths(spark, os.path.join(output, "trigger=*"))
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def first_arrivals(stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Emit each non-null post id once, with the batch date it first arrived in."""
    posts = stream.where(F.col("id").isNotNull()).select("id", "process_date")
    return _write_first_seen(posts, ["id"], output, checkpoint, lambda fresh: fresh)


def read_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """The posts that ``first_arrivals`` has emitted so far."""
    return _read_triggers(spark, output, "id string, first_process_date date")


def maintain_engagement(
    stream: DataFrame, store: str, gold: str, checkpoint: str, account_id: str
) -> StreamingQuery:
    """Keep the daily engagement report of every batch date current as rows arrive.

    Each micro-batch is first written to a Silver store under its own batch id (a replay
    after a restart overwrites the same folder, so no row counts twice). Then the report
    of every batch date the micro-batch touched is recomputed from all stored rows of
    that date and its Gold partition replaced: a late account post changes the pair
    counts of earlier rows of its batch, so the report is not updated incrementally.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dates = sorted(r[0] for r in batch.select("process_date").distinct().collect())
        if not dates:
            return
        batch.write.mode("overwrite").partitionBy("process_date").parquet(
            os.path.join(store, f"batch_id={batch_id}")
        )
        touched = spark.read.option("basePath", store).schema(batch.schema).parquet(
            *[os.path.join(store, "batch_id=*", f"process_date={d.isoformat()}") for d in dates]
        )
        write_partitions(daily_engagement(touched.drop("batch_id"), account_id), gold, dates=dates)

    return (
        stream.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def thread_alerts(stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Count the distinct replies of every conversation by the batch date they first arrived in.

    Each trigger adds its new replies as one small row per conversation and date;
    ``read_alerts`` tells from them which conversations reached a threshold, and when.
    """
    replies = stream.where(
        F.col("conversation_id").isNotNull() & F.col("id").isNotNull() & F.col("in_reply_to_user_id").isNotNull()
    ).select("conversation_id", "id", "process_date")
    return _write_first_seen(
        replies,
        ["conversation_id", "id"],
        output,
        checkpoint,
        lambda fresh: fresh.groupBy("conversation_id", "first_process_date").agg(F.count(F.lit(1)).alias("n_replies")),
    )


def read_alerts(spark: SparkSession, output: str, threshold: int = 100) -> DataFrame:
    """One alert per conversation: the first batch date with ``threshold`` replies, and their number then.

    While files of that date still arrive, the number grows with them.
    """
    counts = _read_triggers(spark, output, "conversation_id string, first_process_date date, n_replies long")
    so_far = W.partitionBy("conversation_id").orderBy("first_process_date")
    return (
        counts.groupBy("conversation_id", "first_process_date")
        .agg(F.sum("n_replies").alias("n"))
        .withColumn("n_replies", F.sum("n").over(so_far))
        .where(F.col("n_replies") >= threshold)
        .groupBy("conversation_id")
        .agg(F.min(F.struct(F.col("first_process_date").alias("alert_date"), "n_replies")).alias("alert"))
        .select("conversation_id", "alert.alert_date", "alert.n_replies")
    )


def _on_time(allowance_days: int) -> Column:
    """True for rows fetched at most ``allowance_days`` after their creation, and not before the day of it."""
    days = F.date_diff("process_date", utc_date(created_timestamp("created_at")))
    return days.between(-1, allowance_days)


def _hour_end() -> Column:
    return (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_end")


def hourly_counts(stream: DataFrame, output: str, checkpoint: str, allowance_days: int = 40) -> StreamingQuery:
    """Distinct posts per UTC creation hour, emitted once the hour is closed.

    Whether a row is on time depends on its own dates alone. The watermark trails the
    latest creation time by two days more than the allowance, so no row that is on time
    finds its hour closed. ``late_posts`` keeps the others, and ``read_hours`` also tells
    the counts so far of hours that are still open.
    """
    hourly = (
        stream.where(_on_time(allowance_days))
        .select("id", hour_start(created_timestamp("created_at")).alias("hour_start"))
        .withWatermark("hour_start", f"{allowance_days + 2} days")
        .dropDuplicates(["hour_start", "id"])
        .groupBy("hour_start")
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .select("hour_start", _hour_end(), "n_posts")
    )
    return _append(hourly, output, checkpoint)


def read_hours(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """(hour_start, hour_end, n_posts, is_open) for every hour that ``hourly_counts`` has seen posts of.

    Counts of open hours may still grow; they come from the state in the checkpoint. Read
    while no trigger runs, as an hour moves from the state to the output when it closes.
    """
    closed = spark.read.schema("hour_start timestamp, hour_end timestamp, n_posts long").parquet(output)
    operators = spark.read.format("state-metadata").load(checkpoint)
    counting = operators.where(F.col("operatorName") == "stateStoreSave").first()["operatorId"]
    state = spark.read.format("statestore").option("operatorId", counting).load(checkpoint)
    so_far = state.select("key.hour_start", F.col("value.count").alias("n_posts")).select("hour_start", _hour_end(), "n_posts")
    return closed.withColumn("is_open", F.lit(False)).union(so_far.withColumn("is_open", F.lit(True)))


def late_posts(stream: DataFrame, output: str, checkpoint: str, allowance_days: int = 40) -> StreamingQuery:
    """The rows with a valid creation time that ``hourly_counts`` leaves out as not on time."""
    return _append(stream.where(~_on_time(allowance_days)), output, checkpoint)


def _append(rows: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    return (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
