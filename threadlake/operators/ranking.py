"""Top-k per group without putting a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-groups a group is split into for the first ranking pass.
RANK_SALT = 64


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread_by: Sequence[str],
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked ``1..k`` (no gaps) within each group by ``order``.

    ``order`` must be a total order within a group. The group is first split by a hash of
    ``spread_by`` into ``RANK_SALT`` parts and each part keeps its own top ``k``; the
    final ranking then sees at most ``k * RANK_SALT`` candidates per group. The result is
    exact because a group's top ``k`` is contained in the union of its parts' top ``k``.
    """
    group_cols = list(group_cols)
    salted = df.withColumn(
        "_part", F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(RANK_SALT))
    )
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group_cols, "_part").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = first.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    ).where(F.col(rank_col) <= k)
    return ranked.drop("_part", "_r")
