"""Gold-side queries, lake writers and landing against reference SQL and laws."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from threadlake.operators import reports as ops
from threadlake.queries import reports as q
from tests.conftest import assert_same_rows

CASES = [
    (q.report_history_latest, q.REPORT_HISTORY_LATEST_SQL),
    (q.duplicate_loads, q.DUPLICATE_LOADS_SQL),
    (q.export_tsv, q.EXPORT_TSV_SQL),
    (q.bronze_land, q.BRONZE_LAND_SQL),
    (q.daily_batch_run, q.DAILY_BATCH_RUN_SQL),
    (q.report_reconciliation, q.REPORT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_root, odd_root, job, sql, which):
    root = small_root if which == "small" else odd_root
    assert assert_same_rows(job(spark, root), root, sql) > 0


@pytest.mark.parametrize("job,sql", [(q.gold_to_database, q.GOLD_TO_DATABASE_SQL), (q.report_upsert, q.REPORT_UPSERT_SQL)])
def test_report_content_after_load(spark, odd_root, job, sql):
    out = job(spark, odd_root)
    assert out.where(F.col("loaded_at").isNull()).isEmpty()
    assert assert_same_rows(out.drop("loaded_at"), odd_root, sql) > 0


def test_merge_is_idempotent(spark, odd_root):
    table = q._history(spark, odd_root)
    fresh = ops.gold_rows(q._gold(spark, odd_root), "harborline", loaded_at=dt.datetime(2024, 5, 1))
    once = ops.merged(table, fresh)
    twice = ops.merged(once, fresh)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def _rows(spark, root):
    return {(r[0], r[1]) for r in spark.read.parquet(root).select("process_date", "v").collect()}


def test_empty_strings_load_as_null(spark):
    from threadlake.sinks.database import empty_strings_as_null

    df = spark.createDataFrame([("", 1, " "), ("x", None, None)], "a string, b long, c string")
    assert [tuple(r) for r in empty_strings_as_null(df).collect()] == [(None, 1, " "), ("x", None, None)]


def test_append_twice_doubles_merge_twice_does_not(spark, odd_root):
    table = q._history(spark, odd_root)
    fresh = ops.gold_rows(q._gold(spark, odd_root), "harborline", loaded_at=dt.datetime(2024, 5, 1))
    n_table, n_fresh = table.count(), fresh.count()
    assert ops.appended(ops.appended(table, fresh), fresh).count() == n_table + 2 * n_fresh
    merged_once = ops.merged(table, fresh).count()
    assert ops.merged(ops.merged(table, fresh), fresh).count() == merged_once
