"""Percent-encoding of request parameters, evaluated by Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadlake.sources.tables import as_column


def percent_encode(value: Column | str) -> Column:
    """UTF-8 percent-encoding that keeps only ``A-Z a-z 0-9 - . _ ~`` literal.

    Spark's ``url_encode`` is form encoding: it writes a space as '+', keeps '*' and
    escapes '~'. A literal '+' is escaped by it as %2B, so the three fix-ups below are
    unambiguous.
    """
    encoded = F.url_encode(as_column(value))
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))
