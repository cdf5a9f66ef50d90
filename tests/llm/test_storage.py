"""Sides of a join are copied to every executor only when they are small in rows and in bytes."""

from __future__ import annotations

from pyspark.sql import functions as F

from threadlake.llm.storage import sized, stored


def is_broadcast(df) -> bool:
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()


def test_few_wide_rows_are_shuffled(spark):
    wide = stored(spark.range(40).select("id", F.array_join(F.transform(F.sequence(F.lit(1), F.lit(5000)), lambda i: F.sha2((i * F.col("id")).cast("string"), 256)), "").alias("text")), "wide")
    assert not is_broadcast(sized(wide, max_bytes=1 << 20)) and is_broadcast(sized(wide, max_bytes=1 << 27))
    assert is_broadcast(sized(wide.select("id"))) and not is_broadcast(sized(wide.select("id"), max_rows=39))
