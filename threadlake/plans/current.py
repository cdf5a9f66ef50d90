"""A stored table of current posts, replaced as a whole by each merge.

Every merge writes a new version beside the earlier ones. Spark marks a folder as complete
after its last file, and readers take the newest complete version, so they see a merge
entirely or not at all. Earlier versions stay until the table's owner removes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from threadlake.operators.quality import merge_current, posts_current
from threadlake.sinks.lake import existing_paths


def _versions(spark: SparkSession, table: str, file: str = "") -> list[int]:
    found = existing_paths(spark, os.path.join(table, "version=*", file) if file else os.path.join(table, "version=*"))
    return sorted(int(path.split("version=")[-1].split("/")[0]) for path in found)


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of the table, or None before the first merge."""
    complete = _versions(spark, table, "_SUCCESS")
    return spark.read.parquet(os.path.join(table, f"version={complete[-1]}")) if complete else None


def merge_batch(batch: DataFrame, table: str) -> DataFrame:
    """Upsert Silver rows by post id and return the new table.

    Of two merges that run at the same time, the later one fails and can be repeated.
    """
    spark = batch.sparkSession
    current = read_current(spark, table)
    merged = posts_current(batch) if current is None else merge_current(current, batch)
    number = max(_versions(spark, table), default=0) + 1
    merged.write.mode("error").parquet(os.path.join(table, f"version={number}"))
    return read_current(spark, table)
