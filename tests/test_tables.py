"""Scratch folders come from the session's shared checkpoint folder."""

from __future__ import annotations

from threadlake.sources.tables import scratch_dir, shared_folder


def test_scratch_dirs_are_fresh_folders_under_the_shared_folder(spark):
    base = shared_folder(spark)
    first, second = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    assert first.startswith(base) and second.startswith(base) and first != second
    assert spark.sparkContext.getCheckpointDir() is not None
