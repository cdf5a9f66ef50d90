"""Intermediate tables and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlake.sources.tables import scratch_dir

# A stored side with at most this many rows and bytes of (compressed) files is copied to every
# executor; a larger one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 16 << 20

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later steps read files that outlive any executor, and Spark knows their true size when
    it chooses a join.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(small: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """``small`` marked for broadcast when its rows and its bytes are within bounds, else unchanged.

    ``small`` should be a stored table, whose size Spark takes from its files and whose rows from their footers.
    """
    size = int(str(small._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    fits = size <= (BROADCAST_BYTES if max_bytes is None else max_bytes)
    return F.broadcast(small) if fits and small.count() <= (BROADCAST_ROWS if max_rows is None else max_rows) else small


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
