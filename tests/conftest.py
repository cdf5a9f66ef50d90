"""Shared fixtures: a local Spark session and the folder of test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "posts",
    "post_users",
    "bronze_lines",
    "search_queries",
    "search_responses",
    "engagement_history",
)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="threadlake-checkpoints-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("threadlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return os.path.join(data_dir(), "odd")


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value, places: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    return value


def spark_rows(df) -> list[tuple]:
    """Collect rows; timestamps come back as local wall-clock times and become UTC-aware."""
    out = []
    for row in df.collect():
        out.append(
            tuple(
                v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) and v.tzinfo is None else v
                for v in row
            )
        )
    return out


def assert_same_rows(df, root: str, sql: str, places: int = 9) -> int:
    """Assert that ``df`` and DuckDB ``sql`` return the same multiset of rows."""
    cols, expected = duck_rows(root, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = Counter(tuple(_norm(v, places) for v in r) for r in spark_rows(df))
    want = Counter(tuple(_norm(v, places) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:3]}"
    )
    return sum(want.values())
