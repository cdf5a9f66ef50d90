"""Join helpers with an explicit size check before broadcasting.

A side is broadcast only after counting it: below the bound every executor gets a copy
and the large side is not shuffled at all. Above it the join is a plain shuffle join;
adaptive execution splits the partitions of keys that turn out to be hot, and only those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup side may have and still be broadcast. The sides broadcast here are keyed
# summaries (one row per batch and conversation, per account); a few million such rows are
# a few hundred megabytes at most.
BROADCAST_MAX_ROWS = 2_000_000


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small`` on equal ``on`` columns, broadcasting ``small`` when it fits.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``; the big side is always
    the preserved one.
    """
    small_rows = small.limit(max_rows + 1).count()
    return sized_join(big, small, on, how, small_rows, max_rows)


def sized_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str,
    small_rows: int,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """``lookup_join`` for a small side whose row count is already known."""
    return big.join(F.broadcast(small) if small_rows <= max_rows else small, list(on), how)
