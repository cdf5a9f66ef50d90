"""Column expressions shared by the jobs. All of them are built-in Spark functions,
so they stay inside whole-stage code generation."""

from threadlake.functions.dates import (
    created_date,
    created_timestamp,
    hour_start,
    iso_week_start,
    utc_date,
    utc_iso_seconds,
    valid_created_at,
    weekday,
)
from threadlake.functions.text import hashtags, mentions
from threadlake.functions.urls import percent_encode

__all__ = [
    "created_date",
    "created_timestamp",
    "hour_start",
    "iso_week_start",
    "utc_date",
    "utc_iso_seconds",
    "valid_created_at",
    "weekday",
    "hashtags",
    "mentions",
    "percent_encode",
]
