"""The stored table of current posts: repeated merges change nothing, failed ones leave it as it was."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from threadlake.plans.current import merge_batch, read_current
from threadlake.sources.tables import POSTS, read_table


def _rows(df):
    return sorted(map(str, df.collect()))


def test_merges_in_any_grouping_give_one_table(spark, odd_root):
    posts = read_table(spark, odd_root, POSTS)
    base = tempfile.mkdtemp(prefix="current-")
    at_once = _rows(merge_batch(posts, os.path.join(base, "once")))
    middle = posts.agg(F.percentile_approx(F.unix_date("process_date"), 0.5)).first()[0]
    late = F.unix_date("process_date") > middle
    stepwise = os.path.join(base, "steps")
    assert read_current(spark, stepwise) is None
    for part in (posts.where(~late), posts.where(late), posts.where(~late)):
        merge_batch(part, stepwise)
    assert _rows(read_current(spark, stepwise)) == at_once


def test_failed_merge_leaves_the_table(spark, odd_root):
    posts = read_table(spark, odd_root, POSTS)
    table = os.path.join(tempfile.mkdtemp(prefix="current-"), "table")
    before = _rows(merge_batch(posts, table))
    broken = posts.withColumn("text", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        merge_batch(broken, table)
    assert _rows(read_current(spark, table)) == before
    assert _rows(merge_batch(posts, table)) == before
