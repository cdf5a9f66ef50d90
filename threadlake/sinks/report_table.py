"""The report table kept in the lake: loads that are appended whole or not at all.

Each load is a folder of its own. Tasks write it under a staging name and one rename
publishes it, so readers never see part of a load, and a failed one leaves the table as it was.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.sinks.lake import existing_paths, rename

LOAD = "load"


def create_report_table(rows: DataFrame, table: str) -> None:
    """Start a report table at the folder ``table`` with ``rows``, which fix its columns. It must not exist yet."""
    rows.write.parquet(os.path.join(table, f"{LOAD}=start"))


def read_report_table(spark: SparkSession, table: str) -> DataFrame:
    """All published rows. The columns are those that the table started with."""
    start = spark.read.parquet(os.path.join(table, f"{LOAD}=start"))
    return spark.read.schema(start.schema).option("basePath", table).parquet(os.path.join(table, f"{LOAD}=*")).select(*start.columns)


def append_loads(rows: DataFrame, table: str, load: str | None = None) -> list[str]:
    """Append ``rows`` to an existing report table and return the names of the loads that were added.

    Columns go by name. The column named by ``load`` tells which rows make up one load; a load that the table has already
    is not added again, which lets a broken run be repeated. Without it all rows are one new load.
    """
    spark = rows.sparkSession
    columns = read_report_table(spark, table).columns
    named = F.lit(uuid.uuid4().hex) if load is None else F.col(load).cast("string")
    # Names that begin with an underscore are hidden from readers.
    staging = os.path.join(table, f"_staging-{uuid.uuid4().hex}")
    rows.select(*columns, named.alias(LOAD)).write.partitionBy(LOAD).parquet(staging)
    present = {os.path.basename(path) for path in existing_paths(spark, os.path.join(table, f"{LOAD}=*"))}
    added = []
    for path in existing_paths(spark, os.path.join(staging, f"{LOAD}=*")):
        name = os.path.basename(path)
        if name not in present:
            rename(spark, path, os.path.join(table, name))
            added.append(name.removeprefix(f"{LOAD}="))
    return added
